"""Plan shape and invariants of the jobs."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F
from supportlens.plans import cost_kpis, marts, profile
from supportlens.sources import load_tables


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_repeated_adjustment_rows_change_no_cost(spark, sf0001):
    t = load_tables(spark, sf0001)
    doubled = t.replace(financial_adjustments=t.financial_adjustments.unionByName(t.financial_adjustments))
    for plan in (cost_kpis.support_cost_per_ticket, cost_kpis.cost_per_1000_trips_by_ride_type, cost_kpis.refund_cost_per_ticket):
        a, b = plan(t), plan(doubled)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_marts_keep_their_grain(spark, sf0001):
    t = load_tables(spark, sf0001)
    assert marts.mart_trip_support_performance(t).count() == t.trips.count()
    assert marts.mart_trip_support_performance(t).select("trip_id").distinct().count() == t.trips.count()
    enrolled_known = t.experiment_assignments.join(t.support_tickets.select("ticket_id"), "ticket_id", "left_semi")
    assert marts.mart_experiment_performance(t).select("assignment_id").distinct().count() == enrolled_known.count()


def test_null_profile_can_keep_only_columns_with_nulls(spark, sf0001):
    t = load_tables(spark, sf0001)
    some = profile.null_profile(t, only_nonzero=True).collect()
    assert some and all(r["null_count"] > 0 for r in some)


def test_null_keys_are_spread_over_partitions(spark):
    from supportlens.operators.joins import left_join_nullable_key

    # Two thirds of the rows lack the key, as first contacts lack a parent.
    left = spark.range(3000).selectExpr("id", "CASE WHEN id < 2000 THEN NULL ELSE CAST(id AS STRING) END AS k")
    right = spark.range(2000, 3000).selectExpr("CAST(id AS STRING) AS k", "true AS found")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        def largest_task(df):
            counts = df.groupBy(F.spark_partition_id().alias("p")).count().collect()
            return max(r["count"] for r in counts)

        plain = left.join(right, "k", "left")
        spread = left_join_nullable_key(left, right, "k")
        assert spread.count() == 3000 and spread.where("found").count() == 1000
        assert largest_task(plain) >= 2000
        assert largest_task(spread) < 1000
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
