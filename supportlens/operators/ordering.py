"""Global positions in a sort order, without a single-task window.

An unpartitioned window (``row_number().over(orderBy(...))``) moves every row
into one task.  Here the rows are range-partitioned on the sort key (ties
split by a per-row tiebreaker, so even a value repeated across a third of the
table spreads over many partitions) and sorted within each partition.  A row's
position inside its partition comes from ``monotonically_increasing_id``,
which counts consecutively within a partition; per-(partition, group) block
sizes - one row per block - give each block's starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import stored

_LOW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33
#: A task that sorts this many narrow rows needs a few hundred MB.
ROWS_PER_TASK = 1_000_000
#: A sketch is off by one position in _ACCURACY at most; the margin is five times that.
_ACCURACY, _MARGIN = 10_000, 0.0005
#: Smaller groups are sorted whole; there the margin would be a few positions.
_SMALL_GROUP = 20_000


def _null_safe_on(
    left: str, right: str, cols: list[str], pairs: list[tuple[str, str]] = ()
) -> Column:
    """Null-safe equality of aliased frames on ``cols``, plus equality of column pairs."""
    conds = [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols]
    conds += [F.col(f"{left}.{a}") == F.col(f"{right}.{b}") for a, b in pairs]
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def with_positions(
    df: DataFrame,
    order: list[Column | str],
    groups: list[str] = (),
    *,
    partitions: int | None = None,
    name: str = "position",
) -> DataFrame:
    """``df`` with ``name`` = 1..n in ``order`` within each group (gap-free, distinct).

    Rows that tie on every ordering column get distinct positions in an
    arbitrary order among themselves.
    """
    groups = list(groups)
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    keyed = df.withColumn("__tie", F.monotonically_increasing_id())
    sort_key = [*[F.col(g).asc_nulls_last() for g in groups], *order_cols, F.col("__tie")]
    ordered = keyed.repartitionByRange(n_parts, *sort_key).sortWithinPartitions(*sort_key)
    tagged = ordered.withColumn("__id", F.monotonically_increasing_id()).withColumns(
        {
            "__part": F.shiftright("__id", _LOW_BITS),
            "__local": F.col("__id") - F.shiftleft(F.shiftright("__id", _LOW_BITS), _LOW_BITS),
        }
    )
    # Sampled range bounds differ between runs of a plan, so the numbered rows
    # are stored once: block sizes and positions come from the same copy.
    tagged = stored(tagged, "positions")
    blocks = tagged.groupBy("__part", *groups).agg(
        F.min("__local").alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    # One row per (partition, group) block: bounded by partitions + groups.
    before = F.sum("__n").over(
        Window.partitionBy(*groups).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = blocks.select("__part", *groups, "__first", F.coalesce(before, F.lit(0)).alias("__before"))
    if groups:
        b = blocks.alias("b")
        t = tagged.alias("t")
        cond = _null_safe_on("t", "b", groups, [("__part", "__part")])
        joined = t.join(b, cond).select("t.*", "b.__first", "b.__before")
    else:
        joined = tagged.join(F.broadcast(blocks), "__part")  # a row for each partition
    pos = F.col("__before") + (F.col("__local") - F.col("__first")) + F.lit(1)
    return joined.withColumn(name, pos).drop("__tie", "__id", "__part", "__local", "__first", "__before")


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys``, over so many tasks that each gets ``ROWS_PER_TASK`` of its ``rows`` on average.

    Joins and windows on these keys keep that number.  Where the session's
    number of partitions is enough, ``df`` stays as it is.
    """
    tasks = -(-rows // ROWS_PER_TASK)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys) if tasks > usual else df


def _counts_near_quantiles(vals: DataFrame, probs: list[float], groups: list[str]) -> DataFrame:
    """Per group and value ``__v``: ``__rows`` of the ``n`` rows, with values far from all quantiles drawn together.

    A sketch gives bounds around each quantile.  Values outside stand under the
    next bound below them, so all positions near the quantiles stay right.
    """
    v, k = F.col("__v"), len(probs)
    edges = [min(max(p + side * _MARGIN, 0.0), 1.0) for side in (-1, 1) for p in probs]
    sketch = F.percentile_approx(F.nanvl("__v", F.lit(float("inf"))), edges, _ACCURACY)
    bounds = stored(vals.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), sketch.alias("edges")), "quantile-bounds")
    # NaN is above all numbers.
    lows = [F.col("edges")[i] if edges[i] > 0 else F.lit(float("-inf")) for i in range(k)]
    highs = [F.when(F.col("edges")[i] < float("inf"), F.col("edges")[i]).otherwise(float("nan")) if edges[i] < 1 else F.lit(float("nan")) for i in range(k, 2 * k)]
    inside = F.col("n") < _SMALL_GROUP
    for low, high in zip(lows, highs):
        inside = inside | ((v >= low) & (v <= high))
    below = F.greatest(F.lit(float("-inf")), F.lit(None).cast("double"), *(F.when(high < v, high) for high in highs))
    found = vals.alias("v").join(bounds.alias("b"), _null_safe_on("v", "b", groups))
    found = found.select(*(F.col(f"v.{g}").alias(g) for g in groups), "n", F.when(inside, v).otherwise(below).alias("__v"))
    return found.groupBy(*groups, "n", "__v").agg(F.count(F.lit(1)).alias("__rows"))


def exact_quantiles(
    df: DataFrame, value: str, probs: list[float], groups: list[str] = ()
) -> DataFrame:
    """Per group: linearly interpolated quantiles at position p·(n−1) of the sorted values.

    Only values near the quantiles are sorted, so no task holds a group's
    values, however many there are.  Output columns are ``q_<index>`` in the
    order of ``probs``, plus ``n``.
    """
    groups = list(groups)
    vals = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("__v"))
    vals = stored(vals, "quantile-input")  # read for the bounds and again for the counts
    upto = F.sum("__rows").over(Window.partitionBy(*groups, "n").orderBy("__v"))
    ranked = _counts_near_quantiles(vals, probs, groups).withColumn("__upto", upto)

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("__upto") - F.col("__rows") < rank) & (rank <= F.col("__upto")), F.col("__v")))

    positions = [F.lit(p) * (F.col("n") - 1) for p in probs]
    ends = [value_at(end(at) + 1).alias(f"{name}_{i}") for i, at in enumerate(positions) for name, end in (("lo", F.floor), ("hi", F.ceil))]
    found = ranked.groupBy(*groups, "n").agg(*ends)

    def interpolated(i: int) -> Column:
        # From the nearer end, which loses less to rounding.
        low, high, part = F.col(f"lo_{i}"), F.col(f"hi_{i}"), positions[i] - F.floor(positions[i])
        return F.when(part >= 0.5, high - (high - low) * (1 - part)).otherwise(low + (high - low) * part)

    return found.select(*groups, "n", *(interpolated(i).alias(f"q_{i}") for i in range(len(probs))))
