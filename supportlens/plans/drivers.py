"""What drives support cost, and what the guided workflow would change if it were rolled out."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import chi_square_p
from ..operators.facts import cost_sixtieths, ticket_facts
from ..operators.joins import left_join_nullable_key
from ..operators.logistic import fit_logistic
from ..sources.tables import stored
from .base import Tables, job
from .cost_kpis import dollars_from_sixtieths
from .preparation import eligible_tickets
from .quality import ELIGIBLE_ISSUES, EXPERIMENT_LAUNCH
from .support_kpis import RESOLVED

CONTROL, TREATMENT = "Control", "Treatment"
CHANGE_DIMENSIONS = ("city", "issue_type", "channel", "customer_segment")
BALANCE_ATTRIBUTES = ("issue_type", "channel", "priority", "city", "customer_segment")


def _by_attribute(names, label: str, value: str):
    """One row per attribute in ``names``, holding its name and its value."""
    return F.inline(F.array(*[F.struct(F.lit(n).alias(label), F.col(n).alias(value)) for n in names]))


def av_cost_change_drivers(t: Tables, launch=EXPERIMENT_LAUNCH) -> DataFrame:
    """Change in AV support cost around ``launch`` (by trip), per city, issue, channel and rider segment.

    Each dimension splits the same total change; ``share_of_change_pct`` is
    null when that is 0.  Missing values form one null row per dimension.
    """
    trips = t.trips.where(F.col("ride_type") == "AV").select(
        "trip_id", "city", F.col("rider_id").alias("trip_rider"),
        F.coalesce(F.col("requested_at") < F.lit(launch).cast("timestamp_ntz"), F.lit(False)).alias("before"),
    )
    riders = t.riders.select(F.col("rider_id").alias("trip_rider"), "customer_segment")
    facts = ticket_facts(t, trips=False, labor=True, adjustments=True).join(trips, "trip_id")
    # Summed per combination of values first, so that few rows are repeated per dimension.
    combined = (
        left_join_nullable_key(facts, riders, "trip_rider")
        .groupBy(*CHANGE_DIMENSIONS, "before")
        .agg(F.count(F.lit(1)).alias("tickets"), F.sum(cost_sixtieths()).alias("cost60"))
    )
    before, cost = F.col("before"), F.col("cost60")
    nothing = F.lit(0).cast("decimal(38,4)")
    sums = (
        combined.select("before", "tickets", cost.cast("decimal(38,4)").alias("cost60"), _by_attribute(CHANGE_DIMENSIONS, "dimension", "value"))
        .groupBy("dimension", "value")
        .agg(
            F.sum(F.when(before, F.col("tickets")).otherwise(0)).alias("tickets_before"),
            F.sum(F.when(before, 0).otherwise(F.col("tickets"))).alias("tickets_after"),
            F.sum(F.when(before, cost).otherwise(nothing)).alias("before60"),
            F.sum(F.when(before, nothing).otherwise(cost)).alias("after60"),
        )
        .withColumn("change60", F.col("after60") - F.col("before60"))
    )
    total = F.sum("change60").over(Window.partitionBy("dimension"))
    return sums.select(
        *["dimension", "value", "tickets_before", "tickets_after"],
        dollars_from_sixtieths(F.col("before60")).alias("cost_before"),
        dollars_from_sixtieths(F.col("after60")).alias("cost_after"),
        dollars_from_sixtieths(F.col("change60")).alias("cost_change"),
        F.try_divide(F.col("change60").cast("double") * 100, total.cast("double")).alias("share_of_change_pct"),
    )


def experiment_balance_check(t: Tables) -> DataFrame:
    """Chi-square tests that the arms are of one size and received alike tickets.

    'arm_split' compares the arms with an even split; each other check tests
    one ticket attribute for independence of the arm.  Always six rows.
    """
    arms = t.experiment_assignments.where(F.col("experiment_group").isin(CONTROL, TREATMENT)).select("ticket_id", "experiment_group")
    tickets = t.support_tickets.select("ticket_id", "trip_id", "rider_id", "issue_type", "channel", "priority")
    rows = left_join_nullable_key(arms.join(tickets, "ticket_id"), t.trips.select("trip_id", "city"), "trip_id")
    rows = left_join_nullable_key(rows, t.riders.select("rider_id", "customer_segment"), "rider_id")
    combined = rows.groupBy(*BALANCE_ATTRIBUTES).agg(
        F.count_if(F.col("experiment_group") == CONTROL).alias("c"), F.count_if(F.col("experiment_group") == TREATMENT).alias("t")
    ).withColumn("arm_split", F.lit(None).cast("string"))
    checks = ("arm_split", *BALANCE_ATTRIBUTES)
    levels = combined.select("c", "t", _by_attribute(checks, "check_name", "level")).groupBy("check_name", "level").agg(
        F.sum("c").cast("double").alias("c"), F.sum("t").cast("double").alias("t")
    )
    per_check = Window.partitionBy("check_name")
    all_c, all_t = F.sum("c").over(per_check), F.sum("t").over(per_check)
    # Pearson's sum over both cells of a level, in a form that treats the arms alike.
    part = F.try_divide(F.pow(F.col("c") * all_t - F.col("t") * all_c, F.lit(2)), (F.col("c") + F.col("t")) * all_c * all_t)
    found = levels.withColumn("part", part).groupBy("check_name").agg(
        F.sum("c").alias("c"), F.sum("t").alias("t"), F.sum("part").alias("independence"), F.count(F.lit(1)).alias("levels")
    )
    names = t.spark.range(1).select(F.explode(F.array(*[F.lit(n) for n in checks])).alias("check_name"))
    split = F.col("check_name") == "arm_split"
    out = names.join(found, "check_name", "left").select(
        "check_name",
        F.coalesce("c", F.lit(0)).cast("long").alias("control_tickets"),
        F.coalesce("t", F.lit(0)).cast("long").alias("treatment_tickets"),
        F.when(split, F.try_divide(F.pow(F.col("c") - F.col("t"), F.lit(2)), F.col("c") + F.col("t")))
        .when(F.col("levels") > 1, F.col("independence")).alias("chi_square"),
        F.when(split, 1).otherwise(F.coalesce(F.col("levels") - 1, F.lit(0))).cast("long").alias("degrees_of_freedom"),
    )
    return out.withColumn("p_value", chi_square_p(F.col("chi_square"), F.col("degrees_of_freedom")))


def workflow_rollout_estimate(t: Tables) -> DataFrame:
    """Per eligible issue: what guiding every eligible ticket would change, from the arms' means.

    Changes are treatment minus control, null when an arm has nothing to
    average; the projection multiplies the cost change by all eligible tickets.
    """
    eligible = eligible_tickets(t)
    arms = t.experiment_assignments.where(F.col("experiment_group").isin(CONTROL, TREATMENT)).select("ticket_id", "experiment_group")
    enrolled = eligible.join(arms, "ticket_id", "left_semi").select(*t.support_tickets.columns)
    facts = ticket_facts(t, trips=False, events=True, labor=True, adjustments=True, repeats=True, tickets=enrolled)
    settled = (F.col("was_escalated") == 0) & (F.col("had_repeat_window") == 0)
    # Eligible tickets are first contacts already.
    in_population = F.col("resolution_us").isNotNull() & (F.col("status") == RESOLVED)
    measures = facts.select(
        "ticket_id", "issue_type",
        (cost_sixtieths().cast("double") / 60).alias("cost"),
        F.col("refund_amount").cast("double").alias("refund"),
        F.when(in_population, F.when(settled, 100.0).otherwise(0.0)).alias("fcr"),
    )

    def arm(name):
        return F.col("experiment_group") == name

    def change(column):
        return F.avg(F.when(arm(TREATMENT), F.col(column))) - F.avg(F.when(arm(CONTROL), F.col(column)))

    effects = arms.join(measures, "ticket_id").groupBy("issue_type").agg(
        F.count_if(arm(CONTROL)).alias("control_tickets"),
        F.count_if(arm(TREATMENT)).alias("treatment_tickets"),
        change("cost").alias("cost_per_ticket_change"),
        change("refund").alias("refund_per_ticket_change"),
        change("fcr").alias("fcr_change_pct_points"),
    )
    issues = t.spark.range(1).select(F.explode(F.array(*[F.lit(i) for i in ELIGIBLE_ISSUES])).alias("issue_type"))
    counts = eligible.groupBy("issue_type").agg(F.count(F.lit(1)).alias("eligible_tickets"))
    filled = issues.join(counts, "issue_type", "left").join(effects, "issue_type", "left").fillna(
        0, subset=["eligible_tickets", "control_tickets", "treatment_tickets"]
    )
    return filled.select(
        *["issue_type", "eligible_tickets", "control_tickets", "treatment_tickets"],
        *["cost_per_ticket_change", "refund_per_ticket_change", "fcr_change_pct_points"],
        (F.col("cost_per_ticket_change") * F.col("eligible_tickets")).alias("projected_cost_change"),
    )


def trip_contact_drivers(t: Tables) -> DataFrame:
    """How much each property of a trip changes the odds of a support contact, the others held equal.

    A logistic regression over all AV and traditional trips with a fare and a
    distance, on ride type, cancellation, fare and distance together.
    ``odds_ratio`` is per unit of the term, with its 95% interval; that of
    'intercept' is the odds when all terms are 0.  A trip with several tickets
    counts as one contact.  All values are null where the data have no unique
    finite maximum, as when no trip was cancelled.
    """
    contacted = t.support_tickets.select("trip_id").where("trip_id is not null").distinct().withColumn("contacted", F.lit(1))
    trips = t.trips.where(F.col("ride_type").isin("AV", "Traditional") & F.col("fare_amount").isNotNull() & F.col("distance_km").isNotNull())
    terms = {
        "av": (F.col("ride_type") == "AV").cast("int"),
        "cancelled": F.coalesce(F.col("trip_status") == "cancelled", F.lit(False)).cast("int"),
        "fare_amount": F.col("fare_amount"),
        "distance_km": F.col("distance_km"),
    }
    rows = trips.select("trip_id", *(c.alias(name) for name, c in terms.items())).join(contacted, "trip_id", "left").fillna(0, ["contacted"])
    fit = fit_logistic(stored(rows.drop("trip_id"), "trip-contacts"), "contacted", list(terms))
    names = ["intercept", *terms]
    if fit is None:
        found = [(name, None, None, None) for name in names]
    else:
        found = [(name, *(math.exp(b + z * se) for z in (0, -1.96, 1.96))) for name, b, se in zip(names, fit.coefficients.tolist(), fit.standard_errors.tolist())]
    return t.spark.createDataFrame(found, "term string, odds_ratio double, ci_low double, ci_high double")


trip_contact_drivers_job = job(trip_contact_drivers)
av_cost_change_drivers_job = job(av_cost_change_drivers)
experiment_balance_check_job = job(experiment_balance_check)
workflow_rollout_estimate_job = job(workflow_rollout_estimate)
