"""Experiment statistics against published values, brute force and their laws."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from supportlens.functions import t_quantile, t_two_sided_p
from supportlens.operators import experiment_stats as xs
from supportlens.plans import experiment
from supportlens.sources import load_tables


def arm_rows(spark, control, treatment, metric="m"):
    """Rows of two arms with the given outcome values (made up for the test)."""
    data = [("Control", float(v)) for v in control] + [("Treatment", float(v)) for v in treatment]
    return spark.createDataFrame(data, f"experiment_group string, {metric} double")


def test_pooled_z_test_reproduces_published_csat_result(spark):
    df = arm_rows(spark, [1] * 88 + [0] * (381 - 88), [1] * 139 + [0] * (390 - 139))
    r = xs.proportion_ztests(df, ["m"]).first()
    assert (r["n0"], r["x0"], r["n1"], r["x1"]) == (381, 88, 390, 139)
    assert r["z"] == pytest.approx(3.8207, abs=1e-4)
    assert r["p_value"] == pytest.approx(0.000133, abs=1e-6)
    assert r["significant"] is True


@pytest.mark.parametrize(
    "counts, z, p",
    [((278, 882, 219, 866), -2.8873, 0.003886), ((185, 882, 135, 866), -2.9114, 0.003598)],
)
def test_pooled_z_test_other_published_rates(spark, counts, z, p):
    x0, n0, x1, n1 = counts
    df = arm_rows(spark, [1] * x0 + [0] * (n0 - x0), [1] * x1 + [0] * (n1 - x1))
    r = xs.proportion_ztests(df, ["m"]).first()
    assert r["z"] == pytest.approx(z, abs=1e-4)
    assert r["p_value"] == pytest.approx(p, abs=1e-6)


def test_wald_interval_matches_published_csat_interval(spark):
    df = arm_rows(spark, [1] * 88 + [0] * (381 - 88), [1] * 139 + [0] * (390 - 139))
    r = xs.proportion_diff_ci(df, ["m"]).first()
    assert r["effect"] == pytest.approx(12.55, abs=0.01)
    assert r["ci_low"] == pytest.approx(6.18, abs=0.01)
    assert r["ci_high"] == pytest.approx(18.91, abs=0.01)


@pytest.mark.parametrize("dof, q", [(1, 12.706205), (10, 2.228139), (100, 1.983972), (1000, 1.962339)])
def test_t_quantile(spark, dof, q):
    got = spark.range(1).select(t_quantile(0.975, F.lit(float(dof))).alias("q")).first()["q"]
    assert got == pytest.approx(q, abs=1e-6)


def test_t_tail_is_symmetric_and_exact_at_quantile(spark):
    r = spark.range(1).select(
        t_two_sided_p(F.lit(2.228139), F.lit(10.0)).alias("a"),
        t_two_sided_p(F.lit(-2.228139), F.lit(10.0)).alias("b"),
    ).first()
    assert r["a"] == pytest.approx(0.05, abs=1e-6) and r["a"] == r["b"]


def welch_by_hand(a, b):
    a, b = np.asarray(a, float), np.asarray(b, float)
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(va + vb)
    dof = (va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1))
    return t, dof


def test_welch_matches_hand_formula(spark):
    rng = np.random.default_rng(7)
    control, treatment = rng.normal(10, 3, 40), rng.normal(11, 5, 25)
    r = xs.welch_ttests(arm_rows(spark, control, treatment), ["m"]).first()
    t, dof = welch_by_hand(treatment, control)
    assert r["t"] == pytest.approx(t, rel=1e-9)
    assert r["df"] == pytest.approx(dof, rel=1e-9)
    assert r["ci_low"] < r["diff"] < r["ci_high"]


def test_welch_is_null_for_a_single_value_arm(spark):
    r = xs.welch_ttests(arm_rows(spark, [1.0], [2.0, 3.0, 4.0]), ["m"]).first()
    assert r["t"] is None and r["p_value"] is None and r["ci_low"] is None


def test_holm_by_hand(spark):
    p = {"a": 0.01, "b": 0.04, "c": 0.03, "d": None, "e": 0.005}
    df = spark.createDataFrame(list(p.items()), "metric string, p_value double")
    got = {r["metric"]: r for r in xs.holm_adjust(df).collect()}
    # m = 4 non-null: e 0.005*4=0.02, a 0.01*3=0.03, c 0.03*2=0.06, b max(0.06, 0.04)=0.06
    assert got["e"]["holm_p_value"] == pytest.approx(0.02)
    assert got["a"]["holm_p_value"] == pytest.approx(0.03)
    assert got["c"]["holm_p_value"] == pytest.approx(0.06)
    assert got["b"]["holm_p_value"] == pytest.approx(0.06)
    assert got["d"]["holm_p_value"] is None and got["d"]["rank"] is None
    assert [got[k]["reject"] for k in "eacb"] == [True, True, False, False]


def test_arm_describe_matches_pandas(spark):
    rng = np.random.default_rng(3)
    control, treatment = rng.exponential(5, 57).round(2), rng.exponential(4, 31).round(2)
    control[:5] = 0.0  # repeated values
    got = {r["experiment_group"]: r for r in xs.arm_describe(arm_rows(spark, control, treatment), ["m"]).collect()}
    for arm, vals in [("Control", control), ("Treatment", treatment)]:
        s = pd.Series(vals)
        r = got[arm]
        assert r["count"] == len(s)
        assert r["mean"] == pytest.approx(s.mean())
        assert r["std"] == pytest.approx(s.std())
        for q, col in [(0.25, "q25"), (0.5, "median"), (0.75, "q75")]:
            assert r[col] == pytest.approx(s.quantile(q)), (arm, col)
    assert got["Control"]["median_diff"] == pytest.approx(np.median(treatment) - np.median(control))


def test_histogram_counts_sum_to_rows_and_cover_all_bins(spark):
    rng = np.random.default_rng(11)
    control, treatment = rng.uniform(0, 100, 73), [5.0, 5.0, 5.0]
    h = xs.arm_histogram(arm_rows(spark, control, treatment, "resolution_minutes"), "resolution_minutes").collect()
    by_arm = {}
    for r in h:
        by_arm.setdefault(r["experiment_group"], []).append(r)
    assert {a: len(v) for a, v in by_arm.items()} == {"Control": 40, "Treatment": 40}
    assert sum(r["ticket_count"] for r in by_arm["Control"]) == 73
    counts, _ = np.histogram(control, bins=40)
    assert [r["ticket_count"] for r in sorted(by_arm["Control"], key=lambda r: r["bin"])] == list(counts)
    assert {r["bin"]: r["ticket_count"] for r in by_arm["Treatment"]}[1] == 3


def test_bootstrap_interval_is_close_to_normal_interval_and_repeatable(spark):
    rng = np.random.default_rng(5)
    control, treatment = rng.gamma(2, 15, 400).round(2), rng.gamma(2, 13, 380).round(2)
    df = arm_rows(spark, control, treatment)
    first = xs.bootstrap_mean_diff(df, "m", replicates=2000, seed=42).first()
    again = xs.bootstrap_mean_diff(df.repartition(5), "m", replicates=2000, seed=42).first()
    diff = treatment.mean() - control.mean()
    h = 1.96 * math.sqrt(treatment.var(ddof=1) / 380 + control.var(ddof=1) / 400)
    assert first["mean_diff"] == pytest.approx(diff)
    assert abs(first["ci_low"] - (diff - h)) <= 0.1 * h
    assert abs(first["ci_high"] - (diff + h)) <= 0.1 * h
    assert (first["ci_low"], first["ci_high"]) == (again["ci_low"], again["ci_high"])


@pytest.fixture(scope="module")
def report(spark, sf001):
    t = load_tables(spark, sf001)
    return {r["metric"]: r for r in experiment.experiment_report(t).collect()}


def test_report_agrees_with_its_parts(spark, sf001, report):
    t = load_tables(spark, sf001)
    z = {r["metric"]: r for r in experiment.proportion_ztests(t).collect()}
    w = {r["metric"]: r for r in experiment.welch_ttests(t).collect()}
    holm = {r["metric"]: r for r in experiment.holm_adjust(t).collect()}
    assert set(report) == {
        "csat", "escalation", "repeat_contact", "resolution_minutes", "handling_minutes", "cost_per_ticket",
    }
    for m in ["csat", "escalation", "repeat_contact"]:
        assert report[m]["p_value"] == pytest.approx(z[m]["p_value"], rel=1e-9)
        assert report[m]["ci_method"] == "wald" and report[m]["unit"] == "pct_points"
        assert report[m]["holm_p_value"] == pytest.approx(holm[m]["holm_p_value"], rel=1e-9)
    for m, col in [("resolution_minutes", "resolution_minutes"), ("handling_minutes", "total_handling_minutes")]:
        assert report[m]["p_value"] == pytest.approx(w[col]["p_value"], rel=1e-9)
        assert report[m]["ci_low"] == pytest.approx(w[col]["ci_low"], rel=1e-9)
        assert report[m]["ci_method"] == "welch"
    cost = report["cost_per_ticket"]
    assert cost["ci_method"] == "bootstrap" and cost["unit"] == "usd"
    mom = xs.arm_moments(experiment.outcomes(experiment.two_arm_mart(t)), ["total_support_cost"]).first()
    h = 1.96 * math.sqrt(mom["var1"] / mom["n1"] + mom["var0"] / mom["n0"])
    diff = mom["mean1"] - mom["mean0"]
    assert cost["effect"] == pytest.approx(diff, rel=1e-9)
    assert abs(cost["ci_low"] - (diff - h)) <= 0.1 * h
    assert abs(cost["ci_high"] - (diff + h)) <= 0.1 * h


def test_tests_by_city_equal_tests_on_each_city_alone(spark, sf001):
    t = load_tables(spark, sf001)
    by_city = {(r["city"], r["metric"]): r for r in experiment.experiment_tests_by_city(t).collect()}
    mart = experiment.two_arm_mart(t)
    city = "Port Alder"
    alone = experiment.outcomes(mart.where(F.col("city") == city))
    z = {r["metric"]: r for r in xs.proportion_ztests(alone, ["csat", "escalation", "repeat_contact"]).collect()}
    w = {r["metric"]: r for r in xs.welch_ttests(alone, ["resolution_minutes", "total_support_cost"]).collect()}
    assert by_city[(city, "csat")]["p_value"] == pytest.approx(z["csat"]["p_value"], rel=1e-9)
    assert by_city[(city, "cost_per_ticket")]["p_value"] == pytest.approx(w["total_support_cost"]["p_value"], rel=1e-9)
    assert by_city[(city, "escalation")]["n0"] == z["escalation"]["n0"]


def test_cost_growth_split_adds_up(spark, sf001):
    from supportlens.plans import trends

    rows = trends.cost_growth_decomposition(load_tables(spark, sf001)).collect()
    assert rows
    for r in rows:
        assert r["volume_effect"] + r["rate_effect"] == pytest.approx(r["cost_change"], abs=0.011)
