"""Analysis of the guided-workflow experiment over the experiment mart.

Every statistic is computed on the cluster from the mart's rows: arm
summaries, pooled z-tests and Wald intervals for rates, Welch t-tests for
durations and cost, a bootstrap interval for cost, and Holm correction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import experiment_stats as xs
from ..operators.experiment_stats import ARM, CONTROL, TREATMENT
from ..sources.catalog import publish_table
from ..sources.tables import stored
from .base import Tables, job
from .marts import mart_experiment_performance

# Rate outcomes (0/1) and continuous outcomes, as the tests name them.
RATE_METRICS = {"csat": "csat_satisfied", "escalation": "was_escalated", "repeat_contact": "had_repeat_contact"}
CONTINUOUS_METRICS = ["resolution_minutes", "total_handling_minutes", "total_support_cost"]
# Report names of the six metrics, with their mart columns and units.
REPORT_METRICS = [
    ("csat", "csat_satisfied", "pct_points"),
    ("escalation", "was_escalated", "pct_points"),
    ("repeat_contact", "had_repeat_contact", "pct_points"),
    ("resolution_minutes", "resolution_minutes", "minutes"),
    ("handling_minutes", "total_handling_minutes", "minutes"),
    ("cost_per_ticket", "total_support_cost", "usd"),
]
SUMMARY_MEASURES = [
    "tickets", "escalation_rate", "repeat_contact_rate", "avg_resolution_minutes",
    "avg_handling_minutes", "avg_support_cost", "avg_csat_score", "csat_rate",
]
BOOTSTRAP_REPLICATES = 10_000
BOOTSTRAP_SEED = 42


def outcomes(mart: DataFrame, by=()) -> DataFrame:
    """The mart's outcome columns under their test names."""
    return mart.select(
        *by,
        ARM,
        *[F.col(c).alias(n) for n, c in RATE_METRICS.items()],
        *[F.col(c).cast("double").alias(c) for c in CONTINUOUS_METRICS],
    )


def arm_summary_of(mart: DataFrame) -> DataFrame:
    """Per non-null arm label: tickets and unrounded means (rates as fractions)."""
    def d(c: str):
        return F.col(c).cast("double")

    return mart.where(F.col(ARM).isNotNull()).groupBy(ARM).agg(
        F.count("ticket_id").alias("tickets"),
        F.avg(d("was_escalated")).alias("escalation_rate"),
        F.avg(d("had_repeat_contact")).alias("repeat_contact_rate"),
        F.avg("resolution_minutes").alias("avg_resolution_minutes"),
        F.avg(d("total_handling_minutes")).alias("avg_handling_minutes"),
        F.avg(d("total_support_cost")).alias("avg_support_cost"),
        F.avg(d("csat_score")).alias("avg_csat_score"),
        F.avg(d("csat_satisfied")).alias("csat_rate"),
    )


def treatment_effects_of(summary: DataFrame) -> DataFrame:
    """Each summary measure for control and treatment, their difference and relative change."""
    long = summary.where(F.col(ARM).isin(CONTROL, TREATMENT)).select(
        ARM, *[F.col(m).cast("double").alias(m) for m in SUMMARY_MEASURES]
    ).unpivot(ARM, SUMMARY_MEASURES, "measure", "value")
    wide = long.groupBy("measure").agg(
        F.max(F.when(F.col(ARM) == CONTROL, F.col("value"))).alias("control"),
        F.max(F.when(F.col(ARM) == TREATMENT, F.col("value"))).alias("treatment"),
    )
    diff = F.col("treatment") - F.col("control")
    rel = F.when(F.col("control") != 0, diff / F.col("control") * 100)
    return wide.select(
        "measure",
        F.round("control", 3).alias("control"),
        F.round("treatment", 3).alias("treatment"),
        F.round(diff, 3).alias("absolute_difference"),
        F.round(rel, 3).alias("relative_change_pct"),
    )


def arm_summary(t: Tables) -> DataFrame:
    return arm_summary_of(mart_experiment_performance(t))


def treatment_effects(t: Tables) -> DataFrame:
    return treatment_effects_of(arm_summary(t))


def arm_satisfaction(t: Tables) -> DataFrame:
    """Among responders (valid score): responses, satisfied and satisfaction rate per arm."""
    m = mart_experiment_performance(t)
    out = m.where(F.col("csat_satisfied").isNotNull() & F.col(ARM).isNotNull()).groupBy(ARM).agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum("csat_satisfied").cast("long").alias("satisfied"),
    )
    return out.withColumn("satisfaction_rate", F.col("satisfied") / F.col("responses"))


def survey_response_rate(t: Tables) -> DataFrame:
    """Per arm: enrolled rows, valid responses and the response rate."""
    m = mart_experiment_performance(t)
    out = m.where(F.col(ARM).isNotNull()).groupBy(ARM).agg(
        F.count(F.lit(1)).alias("tickets"), F.count("csat_satisfied").alias("responses")
    )
    return out.withColumn("response_rate", F.col("responses") / F.col("tickets"))


def proportion_ztests(t: Tables, alpha: float = 0.05) -> DataFrame:
    return xs.proportion_ztests(outcomes(mart_experiment_performance(t)), list(RATE_METRICS), alpha=alpha)


def proportion_diff_ci(t: Tables) -> DataFrame:
    return xs.proportion_diff_ci(outcomes(mart_experiment_performance(t)), list(RATE_METRICS))


def arm_describe(t: Tables) -> DataFrame:
    return xs.arm_describe(outcomes(mart_experiment_performance(t)), CONTINUOUS_METRICS)


def arm_histogram(t: Tables, metric: str = "resolution_minutes", bins: int = 40) -> DataFrame:
    return xs.arm_histogram(mart_experiment_performance(t), metric, bins)


def welch_ttests(t: Tables) -> DataFrame:
    return xs.welch_ttests(outcomes(mart_experiment_performance(t)), CONTINUOUS_METRICS)


def bootstrap_cost_diff(
    t: Tables, replicates: int = BOOTSTRAP_REPLICATES, seed: int = BOOTSTRAP_SEED
) -> DataFrame:
    return xs.bootstrap_mean_diff(
        mart_experiment_performance(t), "total_support_cost", replicates, seed
    )


def six_pvalues(data: DataFrame, by=()) -> DataFrame:
    """(by, metric, p_value): z-tests for the rates, Welch tests for the rest."""
    z = xs.proportion_ztests(data, list(RATE_METRICS), by).select(*by, "metric", "p_value")
    w = xs.welch_ttests(data, CONTINUOUS_METRICS, by).select(*by, "metric", "p_value")
    return z.unionByName(w)


def holm_adjust(t: Tables, alpha: float = 0.05) -> DataFrame:
    data = outcomes(mart_experiment_performance(t))
    return xs.holm_adjust(six_pvalues(data), alpha).select(
        "metric", "p_value", F.col("rank").cast("int").alias("rank"), "holm_p_value", "reject"
    )


def report_of(
    mart: DataFrame,
    alpha: float = 0.05,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = BOOTSTRAP_SEED,
) -> DataFrame:
    """The six-metric report from an experiment mart (names pooled)."""
    cols = {name: col for name, col, _ in REPORT_METRICS}
    data = mart.select(ARM, *[F.col(c).cast("double").alias(n) for n, c in cols.items()])
    rates = [n for n, _, u in REPORT_METRICS if u == "pct_points"]
    others = [n for n, _, u in REPORT_METRICS if u != "pct_points"]
    z = xs._z_test(xs.arm_moments(data, rates))
    wald = xs.proportion_diff_ci(data, rates)
    rate_rows = z.join(wald, "metric").select(
        "metric", "control_rate", "treatment_rate", "effect", "ci_low", "ci_high",
        F.lit("wald").alias("ci_method"), "p_value",
    ).withColumnsRenamed({"control_rate": "control_value", "treatment_rate": "treatment_value"})
    welch = xs._welch(xs.arm_moments(data, others))
    boot = xs.bootstrap_mean_diff(mart, cols["cost_per_ticket"], replicates, seed).select(
        F.col("ci_low").alias("b_low"), F.col("ci_high").alias("b_high")
    )
    is_boot = F.col("metric") == "cost_per_ticket"
    cont_rows = welch.crossJoin(boot).select(
        "metric",
        F.col("mean0").alias("control_value"),
        F.col("mean1").alias("treatment_value"),
        F.col("diff").alias("effect"),
        F.when(is_boot, F.col("b_low")).otherwise(F.col("ci_low")).alias("ci_low"),
        F.when(is_boot, F.col("b_high")).otherwise(F.col("ci_high")).alias("ci_high"),
        F.when(is_boot, F.lit("bootstrap")).otherwise(F.lit("welch")).alias("ci_method"),
        "p_value",
    )
    rows = xs.holm_adjust(rate_rows.unionByName(cont_rows), alpha)
    units = mart.sparkSession.createDataFrame(
        [(n, u) for n, _, u in REPORT_METRICS], "metric string, unit string"
    )
    return rows.join(F.broadcast(units), "metric").select(
        "metric", "control_value", "treatment_value", "effect", "ci_low", "ci_high", "ci_method",
        "p_value", "holm_p_value", (F.col("holm_p_value") <= alpha).alias("significant"), "unit",
    )


def experiment_report(t: Tables, alpha: float = 0.05) -> DataFrame:
    """Build the experiment mart, compute the report and publish it as ``experiment_report``.

    The mart is stored once in the shared work folder because
    the tests, the bootstrap and the arm means all read it.
    """
    mart = stored(two_arm_mart(t), "experiment-mart")
    return publish_table(report_of(mart, alpha), "experiment_report")


def two_arm_mart(t: Tables) -> DataFrame:
    return mart_experiment_performance(t).where(F.col(ARM).isin(CONTROL, TREATMENT))


def experiment_tests_by_city(t: Tables, alpha: float = 0.05) -> DataFrame:
    """The six tests run separately in every city (null city excluded), Holm within city."""
    mart = two_arm_mart(t).where(F.col("city").isNotNull())
    cols = {name: col for name, col, _ in REPORT_METRICS}
    data = mart.select("city", ARM, *[F.col(c).cast("double").alias(n) for n, c in cols.items()])
    rates = [n for n, _, u in REPORT_METRICS if u == "pct_points"]
    moments = xs.arm_moments(data, list(cols), ["city"])
    z = xs._z_test(moments).select("city", "metric", F.col("p_value").alias("z_p"))
    w = xs._welch(moments).select("city", "metric", F.col("p_value").alias("t_p"))
    is_rate = F.col("metric").isin(*rates)
    tests = moments.join(z, ["city", "metric"]).join(w, ["city", "metric"]).select(
        "city",
        "metric",
        "n0",
        "n1",
        F.col("mean0").alias("control_value"),
        F.col("mean1").alias("treatment_value"),
        (F.col("mean1") - F.col("mean0")).alias("effect"),
        F.when(is_rate, F.col("z_p")).otherwise(F.col("t_p")).alias("p_value"),
    )
    return xs.holm_adjust(tests, alpha, by=["city"]).select(
        "city", "metric", "n0", "n1", "control_value", "treatment_value", "effect", "p_value",
        "holm_p_value",
    )


arm_summary_job = job(arm_summary)
treatment_effects_job = job(treatment_effects)
arm_satisfaction_job = job(arm_satisfaction)
survey_response_rate_job = job(survey_response_rate)
proportion_ztests_job = job(proportion_ztests)
proportion_diff_ci_job = job(proportion_diff_ci)
arm_describe_job = job(arm_describe)
arm_histogram_job = job(arm_histogram)
welch_ttests_job = job(welch_ttests)
bootstrap_cost_diff_job = job(bootstrap_cost_diff)
holm_adjust_job = job(holm_adjust)
experiment_report_job = job(experiment_report)
experiment_tests_by_city_job = job(experiment_tests_by_city)
