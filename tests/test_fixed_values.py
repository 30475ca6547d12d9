"""Breakdowns, cost splits, experiment summaries and profiles against values worked out by hand.

The rows of the worked example, plus: a second copy of trip t1, a trip without a
ride type, a ticket on it and one on an unknown trip, a city without tickets,
and a refund of an unknown ticket.
"""

from decimal import Decimal

import pytest

from supportlens.operators.experiment_stats import proportion_ztests, welch_ttests
from supportlens.plans import cost_kpis, experiment, profile, trends
from supportlens.sources import load_tables, schema_of
from worked_example import rows, ts, worked_tables

D = Decimal


@pytest.fixture(scope="module")
def t(spark):
    def more(table, *extra):
        return spark.createDataFrame([*rows()[table], *extra], schema_of(table))

    t1 = rows()["trips"][0]
    return worked_tables(spark).replace(
        trips=more(
            "trips",
            t1,
            ("t5", "r1", "Port Alder", None, ts(5, 7), None, None, None, "completed", D("5.00"), None),
            ("t6", "r1", "Lowmere", "AV", ts(5, 7), None, None, None, "completed", D("5.00"), None),
        ),
        support_tickets=more(
            "support_tickets",
            ("k7", "t5", "r1", None, ts(5, 8), None, "lost_item", "phone", "low", "open", "a1"),
            ("k8", "t?", "r1", None, ts(5, 8), ts(5, 9), "lost_item", "phone", "low", "resolved", "a1"),
        ),
        financial_adjustments=more("financial_adjustments", ("j4", "k?", "t1", "refund", D("3.00"), "other", ts(5, 8), "USD")),
    )


def values(df, *columns):
    return {tuple(r) for r in (df.select(*columns) if columns else df).collect()}


def test_adjustments_count_once(t):
    assert values(cost_kpis.adjustment_cost_per_ticket(t)) == {("k3", D("17.00")), ("k1", D("8.00")), ("k?", D("3.00"))}
    assert values(cost_kpis.adjustment_split_per_ticket(t)) == {
        ("k1", D("8.00"), D("0.00"), D("8.00")), ("k3", D("12.00"), D("5.00"), D("17.00")), ("k?", D("3.00"), D("0.00"), D("3.00"))
    }
    by_type = values(cost_kpis.refund_cost_by_ride_type(worked_tables(t.spark)))
    assert by_type == {("AV", 3, D("8.00"), D("2.67")), ("Traditional", 2, D("12.00"), D("6.00"))}


def test_experiment_summaries(spark):
    t = worked_tables(spark)  # k1 is treated; k5 and k6 are the control
    assert values(experiment.arm_summary(t)) == {("Control", 2, 0.0, 0.0, 45.0, 3.0, 1.5, None, None), ("Treatment", 1, 0.0, 1.0, 60.0, 5.0, 9.53, 5.0, 1.0)}
    assert values(experiment.treatment_effects(t)) == {
        ("tickets", 2.0, 1.0, -1.0, -50.0),
        ("escalation_rate", 0.0, 0.0, 0.0, None),
        ("repeat_contact_rate", 0.0, 1.0, 1.0, None),
        ("avg_resolution_minutes", 45.0, 60.0, 15.0, 33.333),
        ("avg_handling_minutes", 3.0, 5.0, 2.0, 66.667),
        ("avg_support_cost", 1.5, 9.53, 8.03, 535.333),
        ("avg_csat_score", None, 5.0, None, None),
        ("csat_rate", None, 1.0, None, None),
    }
    assert values(experiment.arm_satisfaction(t)) == {("Treatment", 1, 1, 1.0)}
    assert values(experiment.survey_response_rate(t)) == {("Control", 2, 0, 0.0), ("Treatment", 1, 1, 1.0)}


def test_metrics_keep_their_rows_without_any_outcome(spark):
    df = spark.createDataFrame([], "experiment_group string, a int, b double")
    assert values(proportion_ztests(df, ["a", "b"]), "metric", "n0", "n1", "p_value") == {("a", 0, 0, None), ("b", 0, 0, None)}
    assert values(welch_ttests(df, ["a"]), "metric", "n0", "n1", "t") == {("a", 0, 0, None)}


def test_profiles_show_what_is_stored(spark, tmp_path):
    t = worked_tables(spark)
    for name in rows():
        t.table(name).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([("r1", "2026-01-01", None, " ", 3), ("r1", None, None, "", 4)], "rider_id string, signup_date string, home_city string, customer_segment string, age int").write.parquet(f"{tmp_path}/other/riders.parquet")
    other = load_tables(spark, f"{tmp_path}/other")
    found = values(profile.schema_profile(other, ["riders"]), "column_position", "column_name", "data_type", "row_count", "column_count")
    assert {x for x in found if x[0] in (2, 5)} == {(2, "signup_date", "string", 2, 5), (5, "age", "int", 2, 5)} and len(found) == 5
    assert values(profile.table_row_counts(load_tables(spark, str(tmp_path)))) == {(n, len(r)) for n, r in rows().items()}
    nulls = {r.column_name: (r.null_count, r.null_pct) for r in profile.null_profile(t, ["riders"]).collect()}
    assert nulls == {"rider_id": (0, 0.0), "signup_date": (2, 100.0), "home_city": (0, 0.0), "customer_segment": (0, 0.0)}


def test_cost_growth_compares_with_the_month_before(spark):
    t = worked_tables(spark)
    day = {"t1": (3, 5), "t3": (4, 5), "t2": (2, 5), "t4": (4, 5)}  # AV in March and April, Traditional in February and April
    trips = [(*r[:4], ts(1, 0).replace(month=day[r[0]][0]), *r[5:]) for r in rows()["trips"]]
    found = values(trends.cost_growth_decomposition(t.replace(trips=spark.createDataFrame(trips, schema_of("trips")))), "ride_type", "month", "trips", "previous_trips")
    assert found == {("AV", "2026-04", 1, 1)}
