"""Property tests of the exact building blocks."""

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from supportlens.functions import round_ratio
from supportlens.operators.adjustments import dedup_adjustments
from supportlens.operators.ordering import ROWS_PER_TASK, _counts_near_quantiles, exact_quantiles, spread, with_positions
from supportlens.sources import schema_of

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def half_away(frac: Fraction, digits: int) -> Decimal:
    scaled = abs(frac) * 10**digits
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    sign = -1 if frac < 0 else 1
    return (Decimal(sign * whole).scaleb(-digits)).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP)


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**9)), min_size=1, max_size=30))
def test_round_ratio_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(round_ratio(F.col("n"), F.col("d"), 2, factor=100).alias("r")).collect()
    for (n, d), row in zip(pairs, got):
        assert row["r"] == half_away(Fraction(100 * n, d), 2)


@SETTINGS
@given(st.lists(st.integers(0, 5), min_size=1, max_size=60), st.lists(st.integers(0, 40), min_size=1, max_size=60))
def test_exact_quantiles_match_linear_interpolation(spark, groups, values):
    n = min(len(groups), len(values))
    rows = [(f"g{groups[i]}", float(values[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, "v", [0.0, 0.25, 0.5, 0.9, 1.0], ["g"]).collect()}
    for g in {r[0] for r in rows}:
        vals = np.array([v for k, v in rows if k == g])
        for i, p in enumerate([0.0, 0.25, 0.5, 0.9, 1.0]):
            assert got[g][f"q_{i}"] == pytest.approx(np.quantile(vals, p), rel=1e-12, abs=1e-12)


@SETTINGS
@given(st.lists(st.sampled_from([None, "a", "b"]), min_size=1, max_size=50))
def test_positions_are_gap_free_per_group(spark, keys):
    df = spark.createDataFrame([(k, i % 3) for i, k in enumerate(keys)], "k string, x int")
    out = with_positions(df, ["x"], ["k"], partitions=4).collect()
    for k in set(keys):
        pos = sorted(r["position"] for r in out if r["k"] == k)
        assert pos == list(range(1, keys.count(k) + 1))
    for k in set(keys):
        xs = [r["x"] for r in sorted((r for r in out if r["k"] == k), key=lambda r: r["position"])]
        assert xs == sorted(xs)


adjustment_rows = st.tuples(
    st.sampled_from([None, "j1", "j2", "j3"]),
    st.sampled_from(["k1", "k2"]),
    st.sampled_from([None, "t1"]),
    st.sampled_from(["refund", "appeasement_credit"]),
    st.sampled_from([None, Decimal("1.00"), Decimal("2.50")]),
    st.just("r"),
    st.sampled_from([None, 1, 2]),
    st.just("USD"),
)


@SETTINGS
@given(st.lists(adjustment_rows, min_size=1, max_size=25))
def test_dedup_keeps_one_input_row_per_id(spark, rows):
    from datetime import datetime

    data = [r[:6] + ((datetime(2026, 4, r[6]) if r[6] else None),) + r[7:] for r in rows]
    df = spark.createDataFrame(data, schema_of("financial_adjustments"))
    out = dedup_adjustments(df).collect()
    assert len(out) == len({r[0] for r in data})
    inputs = {tuple(r) for r in data}
    for r in out:
        assert tuple(r) in inputs
        same = [x for x in data if x[0] == r[0]]
        dated = [x[6] for x in same if x[6] is not None]
        assert r[6] == (min(dated) if dated else None)
    doubled = dedup_adjustments(df.unionByName(df)).collect()
    assert sorted(map(tuple, doubled), key=repr) == sorted(map(tuple, out), key=repr)


def test_quantiles_of_many_values_sort_only_those_near_them(spark):
    n, probs = 60_000, [0.0, 0.25, 0.5, 0.9, 1.0]
    value = F.when(F.col("id") % 3 == 0, 7.0).otherwise((F.col("id") * 7919 % n).cast("double"))
    df = spark.range(n).select(F.lit(None).cast("string").alias("g"), value.alias("v"))
    assert _counts_near_quantiles(df.withColumnRenamed("v", "__v"), probs, ["g"]).count() < n / 100
    row = exact_quantiles(df, "v", probs, ["g"]).first()
    want = np.quantile([7.0 if i % 3 == 0 else i * 7919 % n for i in range(n)], probs)
    assert (row["g"], row["n"]) == (None, n) and np.allclose([row[f"q_{i}"] for i in range(5)], want, rtol=1e-12)


def test_large_inputs_spread_over_more_tasks(spark):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = spark.range(10)
    assert spread(df, usual * ROWS_PER_TASK, "id") is df
    assert spread(df, usual * ROWS_PER_TASK + 1, "id").rdd.getNumPartitions() == usual + 1
