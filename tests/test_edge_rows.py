"""Empty tables, missing outcomes, ties and hot values, with results worked out by hand."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from supportlens.operators import experiment_stats as xs
from supportlens.operators.ordering import exact_quantiles, with_positions
from supportlens.plans import blocks, quality
from supportlens.sources.schemas import TABLE_NAMES, schema_of
from supportlens.sources.tables import tables_from_frames


def tables(spark, **rows):
    """All tables, empty but for the given rows (dicts with some of the columns)."""
    frames = {}
    for name in TABLE_NAMES:
        schema = schema_of(name)
        values = [tuple(r.get(c) for c in schema.names) for r in rows.get(name, [])]
        frames[name] = spark.createDataFrame(values, schema)
    return tables_from_frames(spark, frames)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_are_gapless_with_columns_outside_the_key(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = spark.range(200_000).select((F.col("id") % 1000).alias("k"), F.xxhash64("id").alias("other"))
        found = with_positions(df, ["k"]).agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
        assert tuple(found) == (1, 200_000, 200_000)
        q = exact_quantiles(df.withColumn("v", F.col("k").cast("double")), "v", [0.25, 0.5]).first()
        assert (q.q_0, q.q_1) == (249.75, 499.5)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_audit_of_clean_tables_reports_zero_for_every_rule(spark):
    found = {r.check_name: r.issue_count for r in quality.data_quality_audit(tables(spark)).collect()}
    assert {r.name for r in quality.RULES} <= set(found) and set(found.values()) == {0}


def test_single_checks_publish_their_listings(spark):
    from datetime import datetime

    nine, ten, eleven = (datetime(2026, 5, 1, h) for h in (9, 10, 11))
    t = tables(
        spark,
        support_tickets=[
            {"ticket_id": "T1", "trip_id": None, "opened_at": eleven, "resolved_at": nine},
            {"ticket_id": "T2", "trip_id": None, "opened_at": ten},
            {"ticket_id": "T3", "trip_id": "X", "opened_at": nine, "resolved_at": nine},
        ],
        support_events=[{"event_id": "E1", "ticket_id": "T1"}, {"event_id": "E2", "ticket_id": "T9"}, {"event_id": "E3"}],
        customer_feedback=[{"csat_score": s} for s in (0, 6, 6, 1, 5, None)],
    )
    for check, listing, count in (
        ("missing_trip_id", quality.missing_trip_detail, 2),
        ("orphan_events", quality.orphan_event_detail, 1),
        ("resolved_before_opened", quality.resolved_before_opened_detail, 1),
        ("invalid_csat", quality.invalid_csat_by_value, 3),
    ):
        assert [tuple(r) for r in quality._count_and_list(check, listing)(t).collect()] == [(check, count)]
    assert [r.ticket_id for r in spark.table("dq_list_missing_trip_id").orderBy("opened_at").collect()] == ["T2", "T1"]
    assert {r.event_id for r in spark.table("dq_list_orphan_events").collect()} == {"E2", "E3"}
    assert [r.resolution_minutes for r in spark.table("dq_list_resolved_before_opened").collect()] == [-120.0]
    assert {tuple(r) for r in spark.table("dq_list_invalid_csat").collect()} == {(0, 1), (6, 2)}


def test_metrics_without_outcomes_keep_their_rows(spark):
    rows = [("Control", 1.0, None), ("Control", 0.0, None), ("Treatment", 1.0, None), ("Treatment", 1.0, None)]
    df = spark.createDataFrame(rows, "experiment_group string, a double, b double")
    for test in (xs.proportion_ztests, xs.proportion_diff_ci, xs.welch_ttests):
        assert {r.metric for r in test(df, ["a", "b"]).collect()} == {"a", "b"}
    b = xs.proportion_ztests(df, ["b"]).first()
    assert (b.n0, b.n1, b.z, b.p_value) == (0, 0, None, None)


def test_bootstrap_bounds_with_mostly_equal_values_and_many_rows(spark):
    n, units = 40_000, 2_000
    values = np.where(np.arange(n) % 10 == 0, 20.0 + np.arange(n) % 7, 0.0)
    df = spark.createDataFrame([(i, "Treatment" if i % 3 else "Control", float(v)) for i, v in enumerate(values)], "id long, experiment_group string, m double")
    found = xs.bootstrap_mean_diff(df, "m", replicates=2000, units=units).first()
    treated = np.arange(n) % 3 > 0
    h = 1.96 * math.sqrt(values[treated].var() / treated.sum() + values[~treated].var() / (~treated).sum())
    diff = values[treated].mean() - values[~treated].mean()
    assert abs(found.ci_low - (diff - h)) <= 0.1 * h and abs(found.ci_high - (diff + h)) <= 0.1 * h


def test_rider_counts_below_a_hundred_are_exact(spark):
    trips = [{"trip_id": f"P{g}-{i}", "city": f"c{g}", "ride_type": "AV"} for g in range(60) for i in range(99)]
    tickets = [{"ticket_id": f"T{x['trip_id']}", "trip_id": x["trip_id"], "rider_id": f"R{x['trip_id']}"} for x in trips]
    found = blocks.approx_distinct_contacting_riders(tables(spark, trips=trips, support_tickets=tickets)).collect()
    assert len(found) == 60 and {r.approx_riders for r in found} == {99}


@pytest.mark.parametrize(
    "check, joins",
    [("missing_trip_id", 0), ("resolved_before_opened", 0), ("invalid_csat", 0), ("nonpositive_amount", 0), ("ticket_trip_fk", 1), ("refund_above_fare", 1), ("non_av_assignment", 2)],
)
def test_a_check_joins_only_what_it_looks_up(spark, check, joins):
    plan = quality.audit_counts(tables(spark), [check], duplicates=False)._jdf.queryExecution().analyzed().toString()
    assert plan.count("Join ") == joins
