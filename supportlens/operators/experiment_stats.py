"""A/B-test statistics as distributed aggregates plus column arithmetic.

One pass reduces the rows to per-(group, metric, arm) counts, sums and
variances; each test is then an expression over those few rows.  Every
function takes ``by`` so many segments (cities, say) are tested in one job.
Arms are compared exactly ('control' is not 'Control'); the effect is
treatment − control.  Null outcomes don't count, and a metric without any
keeps its row, with null results.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import seeded_uniform
from ..functions.stats import normal_two_sided_p, t_quantile, t_two_sided_p
from .ordering import exact_quantiles

CONTROL, TREATMENT = "Control", "Treatment"
ARM = "experiment_group"
Z_975 = 1.96


def two_arm_rows(df: DataFrame, arm: str = ARM) -> DataFrame:
    """The rows of the control and treatment arms, with ``__t`` = 0 or 1."""
    return df.where(F.col(arm).isin(CONTROL, TREATMENT)).withColumn(
        "__t", (F.col(arm) == TREATMENT).cast("int")
    )


def stack_metrics(df: DataFrame, metrics: list[str], keep: list[str]) -> DataFrame:
    """Long form: one row per (row, metric) with a double ``value``, null without an outcome."""
    pairs = F.inline(
        F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    )
    return df.select(*keep, pairs)


def arm_moments(df: DataFrame, metrics: list[str], by=(), arm: str = ARM) -> DataFrame:
    """Per (by, metric): n, sum, mean and sample variance of each arm (suffix 0 / 1)."""
    by = list(by)
    long = stack_metrics(two_arm_rows(df, arm), metrics, [*by, "__t"])
    aggs = []
    for k in (0, 1):
        v = F.when(F.col("__t") == k, F.col("value"))
        aggs += [
            F.count(v).alias(f"n{k}"),
            F.sum(v).alias(f"x{k}"),
            F.avg(v).alias(f"mean{k}"),
            F.var_samp(v).alias(f"var{k}"),
        ]
    found = long.groupBy(*by, "metric").agg(*aggs)
    if by:
        return found
    # Every metric keeps its row, even without any outcome.
    names = df.sparkSession.createDataFrame([(m,) for m in metrics], "metric string")
    return names.join(found, "metric", "left").fillna(0, ["n0", "n1"])


def _nonzero(count: str) -> Column:
    """A count to divide by, null instead of 0."""
    return F.nullif(F.col(count), F.lit(0))


def _z_test(m: DataFrame) -> DataFrame:
    x0, x1 = F.col("x0"), F.col("x1")
    n0, n1 = _nonzero("n0"), _nonzero("n1")
    p0, p1 = x0 / n0, x1 / n1
    pooled = (x0 + x1) / (n0 + n1)
    defined = (n0 > 0) & (n1 > 0) & (pooled > 0) & (pooled < 1)
    z = F.when(defined, (p1 - p0) / F.sqrt(pooled * (1 - pooled) * (1 / n0 + 1 / n1)))
    return m.withColumn("z", z).withColumn("p_value", normal_two_sided_p(F.col("z")))


def proportion_ztests(df: DataFrame, metrics: list[str], by=(), alpha: float = 0.05, arm: str = ARM):
    """Pooled two-proportion z-tests of treatment against control, two-sided."""
    by = list(by)
    m = _z_test(arm_moments(df, metrics, by, arm))
    return m.select(
        *by,
        "metric",
        "n0",
        F.col("x0").cast("long").alias("x0"),
        "n1",
        F.col("x1").cast("long").alias("x1"),
        "z",
        "p_value",
        (F.col("p_value") < alpha).alias("significant"),
    )


def proportion_diff_ci(df: DataFrame, metrics: list[str], by=(), z: float = Z_975, arm: str = ARM):
    """Unpooled Wald intervals for p1 − p0, in percentage points."""
    by = list(by)
    m = arm_moments(df, metrics, by, arm)
    p0, p1 = F.col("x0") / _nonzero("n0"), F.col("x1") / _nonzero("n1")
    defined = (F.col("n0") > 0) & (F.col("n1") > 0)
    se = F.sqrt(p1 * (1 - p1) / _nonzero("n1") + p0 * (1 - p0) / _nonzero("n0"))
    effect = F.lit(100.0) * (p1 - p0)
    return m.select(
        *by,
        "metric",
        F.when(defined, 100.0 * p0).alias("control_rate"),
        F.when(defined, 100.0 * p1).alias("treatment_rate"),
        F.when(defined, effect).alias("effect"),
        F.when(defined, effect - 100.0 * z * se).alias("ci_low"),
        F.when(defined, effect + 100.0 * z * se).alias("ci_high"),
    )


def _welch(m: DataFrame, confidence: float = 0.975) -> DataFrame:
    n0, n1 = _nonzero("n0"), _nonzero("n1")
    a = F.col("var1") / n1
    b = F.col("var0") / n0
    defined = (n0 >= 2) & (n1 >= 2) & ((a + b) > 0)
    diff = F.col("mean1") - F.col("mean0")
    se = F.sqrt(a + b)
    dof = (a + b) * (a + b) / (a * a / (n1 - 1) + b * b / (n0 - 1))
    m = m.withColumns(
        {
            "diff": F.when((n0 > 0) & (n1 > 0), diff),
            "t": F.when(defined, diff / se),
            "df": F.when(defined, dof),
            "__se": F.when(defined, se),
        }
    )
    q = t_quantile(confidence, F.col("df"))
    return m.withColumns(
        {
            "p_value": t_two_sided_p(F.col("t"), F.col("df")),
            "ci_low": F.col("diff") - q * F.col("__se"),
            "ci_high": F.col("diff") + q * F.col("__se"),
        }
    )


def welch_ttests(df: DataFrame, metrics: list[str], by=(), arm: str = ARM) -> DataFrame:
    """Welch two-sample t-tests of treatment − control with 95% intervals at each metric's df."""
    by = list(by)
    m = _welch(arm_moments(df, metrics, by, arm))
    return m.select(
        *by, "metric", "n0", "n1", "mean0", "mean1", "diff", "t", "df", "p_value", "ci_low", "ci_high"
    )


def holm_adjust(pvalues: DataFrame, alpha: float = 0.05, by=(), p_col: str = "p_value") -> DataFrame:
    """Holm step-down adjustment within each family (``by``); null p-values stay out of m.

    Sorted ascending (ties by metric), adjusted = min(1, running max of
    (m − rank + 1)·p); reject when adjusted ≤ alpha.  The window runs over
    the family's handful of p-values.
    """
    by = list(by)
    present = pvalues.where(F.col(p_col).isNotNull())
    fam = Window.partitionBy(*by)
    order = fam.orderBy(F.col(p_col), F.col("metric"))
    ranked = present.withColumns(
        {"rank": F.row_number().over(order), "__m": F.count(F.lit(1)).over(fam)}
    )
    scaled = (F.col("__m") - F.col("rank") + 1) * F.col(p_col)
    adjusted = ranked.withColumn(
        "holm_p_value",
        F.least(F.lit(1.0), F.max(scaled).over(order.rowsBetween(Window.unboundedPreceding, 0))),
    ).drop("__m")
    missing = pvalues.where(F.col(p_col).isNull()).withColumns(
        {"rank": F.lit(None).cast("int"), "holm_p_value": F.lit(None).cast("double")}
    )
    out = adjusted.unionByName(missing)
    return out.withColumn(
        "reject", F.when(F.col("holm_p_value").isNotNull(), F.col("holm_p_value") <= alpha)
    )


def arm_describe(df: DataFrame, metrics: list[str], by=(), arm: str = ARM) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per (metric, arm),
    with treatment − control mean and median differences."""
    by = list(by)
    long = stack_metrics(two_arm_rows(df, arm), metrics, [*by, arm]).where(F.col("value").isNotNull())
    keys = [*by, "metric", arm]
    basic = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = exact_quantiles(long, "value", [0.25, 0.5, 0.75], keys).select(
        *keys, F.col("q_0").alias("q25"), F.col("q_1").alias("median"), F.col("q_2").alias("q75")
    )
    b, q = basic.alias("b"), quart.alias("q")
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"b.{k}").eqNullSafe(F.col(f"q.{k}"))
    joined = b.join(q, cond, "left").select("b.*", "q.q25", "q.median", "q.q75")
    fam = Window.partitionBy(*by, "metric")
    is_t = F.col(arm) == TREATMENT

    def diff(c: str) -> Column:
        return F.max(F.when(is_t, F.col(c))).over(fam) - F.max(F.when(~is_t, F.col(c))).over(fam)

    return joined.select(
        *by, "metric", arm, "count", "mean", "std", "min", "q25", "median", "q75", "max",
        diff("mean").alias("mean_diff"), diff("median").alias("median_diff"),
    )


def arm_histogram(df: DataFrame, metric: str, bins: int = 40, arm: str = ARM) -> DataFrame:
    """Equal-width bin counts over each arm's own [min, max]; the last bin is closed.

    Every (arm, bin) appears, empty bins with 0.
    """
    rows = df.where(F.col(arm).isin(CONTROL, TREATMENT) & F.col(metric).isNotNull()).select(
        arm, F.col(metric).cast("double").alias("v")
    )
    bounds = rows.groupBy(arm).agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    bounds = bounds.withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    # ``bounds`` has one row per arm, so it is broadcast.
    placed = rows.join(F.broadcast(bounds), arm).withColumn(
        "bin",
        F.when(F.col("width") > 0, F.least(F.floor((F.col("v") - F.col("lo")) / F.col("width")) + 1, F.lit(bins)))
        .otherwise(F.lit(1))
        .cast("int"),
    )
    counts = placed.groupBy(arm, "bin").agg(F.count(F.lit(1)).alias("ticket_count"))
    grid = bounds.select(arm, "lo", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, [arm, "bin"], "left").select(
        arm,
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_low"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_high"),
        F.coalesce("ticket_count", F.lit(0)).cast("long").alias("ticket_count"),
    )


# Poisson(1) cumulative probabilities P(K <= k), k = 0..17; a uniform draw u
# becomes the number of these thresholds lying below it.
_POISSON1_CDF = []
_acc = 0.0
for _k in range(18):
    _acc += math.exp(-1.0) / math.factorial(_k)
    _POISSON1_CDF.append(_acc)


def poisson1(u: Column) -> Column:
    """A Poisson(1) count from a uniform draw, by inverting the CDF."""
    total = F.lit(0)
    for c in _POISSON1_CDF:
        total = total + F.when(u >= F.lit(c), 1).otherwise(0)
    return total


def bootstrap_mean_diff(
    df: DataFrame,
    metric: str,
    replicates: int = 10_000,
    seed: int = 42,
    alpha: float = 0.05,
    arm: str = ARM,
    partitions: int | None = None,
    units: int = 20_000,
) -> DataFrame:
    """Percentile interval of treatment − control mean differences under resampling.

    A Poisson bootstrap of units: every arm's rows are dealt by a hash of all
    their columns into ``units`` random clusters, and in each replicate every
    cluster is drawn Poisson(1) times.  A small arm has one row in nearly
    every cluster, so this is the usual resampling of rows.  The work stays at
    ``units`` × replicates however large the arm is, and the draws hash (seed,
    replicate, arm, unit), so they do not depend on partitioning.  Pass a
    column that tells rows apart: rows equal in all columns share a cluster.

    The clusters are spread over ``partitions`` tasks (default: the shuffle
    partitions) before each is expanded into its replicates.  Replicates where
    an arm draws nothing are dropped.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = two_arm_rows(df, arm).where(F.col(metric).isNotNull())
    unit = F.pmod(F.xxhash64(F.lit(seed), *sorted(df.columns)), F.lit(units))
    clusters = rows.groupBy("__t", unit.alias("unit")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(metric).cast("double")).alias("total")
    )
    clusters = clusters.repartition(parts)
    reps = clusters.withColumn("rep", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
    # The draw is its own column: the Poisson step compares it with many
    # thresholds and must not recompute the hash for each.
    reps = reps.withColumn("u", seeded_uniform(seed, F.col("rep"), F.col("__t"), F.col("unit")))
    weight = poisson1(F.col("u"))
    # The weight is referenced exactly twice below, so Catalyst keeps it in one
    # projection instead of inlining the long expression into every use.
    weighted = reps.withColumn("w", weight)
    per_arm = weighted.groupBy("rep", "__t").agg(
        F.sum(F.col("w") * F.col("n")).alias("sw"), F.sum(F.col("w") * F.col("total")).alias("swv")
    )
    per_rep = per_arm.groupBy("rep").agg(
        *[F.sum(F.when(F.col("__t") == k, F.col("sw"))).alias(f"w{k}") for k in (0, 1)],
        *[F.sum(F.when(F.col("__t") == k, F.col("swv"))).alias(f"s{k}") for k in (0, 1)],
    ).where((F.col("w0") > 0) & (F.col("w1") > 0))
    diffs = per_rep.select((F.col("s1") / F.col("w1") - F.col("s0") / F.col("w0")).alias("d"))
    interval = diffs.agg(
        F.count(F.lit(1)).alias("n_replicates"),
        F.percentile("d", F.array(F.lit(alpha / 2), F.lit(1 - alpha / 2))).alias("ci"),
    )
    observed = rows.agg(
        (F.avg(F.when(F.col("__t") == 1, F.col(metric).cast("double")))
         - F.avg(F.when(F.col("__t") == 0, F.col(metric).cast("double")))).alias("mean_diff")
    )
    return interval.crossJoin(observed).select(
        F.col("n_replicates").cast("long").alias("n_replicates"),
        "mean_diff",
        F.col("ci")[0].alias("ci_low"),
        F.col("ci")[1].alias("ci_high"),
    )
