"""Preparing tables: experiment enrolment, weighted draws, re-keying, planted defects.

Randomness comes from a seeded hash of each row's own key, never from
``rand()``, so results do not depend on how the data is partitioned.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import seeded_uniform
from ..operators.ordering import with_positions
from ..sources.catalog import publish_table
from .base import Tables, job
from .quality import ELIGIBLE_ISSUES, EXPERIMENT_LAUNCH, audit_counts

EXPERIMENT_NAME = "guided_resolution_flow"
DEFAULT_SEED = 42
# Draw weights of the rider segments; other or missing segments get weight 0.
SEGMENT_WEIGHTS = {"Occasional": 1.0, "Regular": 2.5, "Frequent": 5.0}


# ------------------------------------------------------------ experiment enrolment


def eligible_tickets(t: Tables, launch: datetime = EXPERIMENT_LAUNCH, issues=ELIGIBLE_ISSUES, ride_type: str = "AV") -> DataFrame:
    """First tickets of ``ride_type`` trips opened at or after ``launch`` with one of ``issues``."""
    eligible = t.support_tickets.where(
        F.col("parent_ticket_id").isNull()
        & (F.col("opened_at") >= F.lit(launch).cast("timestamp_ntz"))
        & F.col("issue_type").isin(*issues)
        & F.col("trip_id").isNotNull()
    )
    trips = t.trips.where(F.col("ride_type") == ride_type).select("trip_id")
    return eligible.join(trips, "trip_id", "left_semi")


def assign_experiment(
    t: Tables,
    launch: datetime = EXPERIMENT_LAUNCH,
    issues=ELIGIBLE_ISSUES,
    split: float = 0.5,
    seed: int = DEFAULT_SEED,
    experiment_name: str = EXPERIMENT_NAME,
    ride_type: str = "AV",
) -> DataFrame:
    """Enrol first tickets of AV trips opened at or after launch with an eligible issue.

    Each ticket is drawn into Treatment with probability ``split`` from a hash
    of (seed, ticket_id) alone.  Tickets with a null or unknown trip are not
    enrolled.
    """
    enrolled = eligible_tickets(t, launch, issues, ride_type)
    draw = seeded_uniform(seed, F.col("ticket_id"))
    return enrolled.select(
        "ticket_id",
        F.lit(experiment_name).alias("experiment_name"),
        F.when(draw < F.lit(split), "Treatment").otherwise("Control").alias("experiment_group"),
        F.col("opened_at").alias("assigned_at"),
        F.lit(True).alias("eligibility_flag"),
    )


def assign_experiment_and_publish(t: Tables, **params) -> DataFrame:
    """Draw the assignments and publish them as table ``experiment_enrolment``."""
    return publish_table(assign_experiment(t, **params), "experiment_enrolment")


# ---------------------------------------------------------------- weighted draws


def weighted_draw(
    items: DataFrame, key: str, weight: Column, n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """``n`` independent draws with replacement, each item with probability ∝ weight.

    Items are laid end to end on [0, W): hashed buckets get offsets from a
    running sum over the buckets (one row each), items get offsets from a
    running sum within their bucket.  Each draw is a seeded uniform point in
    [0, W), found with an equi-join on a grid of W / items equal cells (an
    item spans only a few cells) plus a range filter.  Output:
    ``(draw_index, <key>)`` for draw_index 1..n.
    """
    spark = items.sparkSession
    weighted = items.select(F.col(key), weight.cast("decimal(20,4)").alias("w")).where(F.col("w") > 0)
    stats = weighted.agg(F.count(F.lit(1)).alias("k"), F.sum("w").alias("total")).first()
    n_items, total = int(stats["k"]), stats["total"]
    if n_items == 0 or n <= 0:
        raise ValueError("nothing to draw from")
    buckets = max(1, math.ceil(n_items / 100_000))
    total_d = float(total)
    cell = total_d / n_items
    b = weighted.withColumn("bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
    within = b.withColumn(
        "run",
        F.sum("w").over(
            Window.partitionBy("bucket").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    # One row per bucket; the running sum over buckets is tiny.
    offsets = b.groupBy("bucket").agg(F.sum("w").alias("bw")).withColumn(
        "off",
        F.sum("bw").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0))
        - F.col("bw"),
    )
    spans = within.join(F.broadcast(offsets.select("bucket", "off")), "bucket").select(
        key,
        (F.col("off") + F.col("run") - F.col("w")).cast("double").alias("lo"),
        (F.col("off") + F.col("run")).cast("double").alias("hi"),
    )
    last_cell = n_items - 1
    cells = spans.withColumn(
        "cell",
        F.explode(
            F.sequence(
                F.least(F.floor(F.col("lo") / cell), F.lit(last_cell)).cast("long"),
                F.least(F.floor(F.col("hi") / cell), F.lit(last_cell)).cast("long"),
            )
        ),
    )
    u = seeded_uniform(seed, F.col("id")) * F.lit(total_d)
    draws = spark.range(1, n + 1).select(
        F.col("id").alias("draw_index"), F.when(u < total_d, u).otherwise(F.lit(0.0)).alias("u")
    ).withColumn("cell", F.least(F.floor(F.col("u") / cell), F.lit(last_cell)).cast("long"))
    hit = draws.join(cells, "cell").where((F.col("u") >= F.col("lo")) & (F.col("u") < F.col("hi")))
    return hit.select("draw_index", key)


def segment_weight(segment: Column, weights=None) -> Column:
    weights = weights or SEGMENT_WEIGHTS
    out = F.lit(0.0)
    for name, w in weights.items():
        out = F.when(segment == name, F.lit(w)).otherwise(out)
    return out


def weighted_rider_draw(t: Tables, seed: int = DEFAULT_SEED, weights=None, n: int | None = None):
    """One rider per trip slot (n = trips rows by default), weighted by segment."""
    n = t.trips.count() if n is None else n
    riders = t.riders.where(F.col("rider_id").isNotNull())
    return weighted_draw(riders, "rider_id", segment_weight(F.col("customer_segment"), weights), n, seed)


# ------------------------------------------------------------------ re-keying


def append_and_rekey(
    batches: list[DataFrame],
    key: str = "event_id",
    order: list[str] = ("event_time",),
    prefix: str = "EVT",
    width: int = 7,
) -> DataFrame:
    """Append batches by column name (missing columns null) and issue new gap-free ids.

    Rows are numbered 1..N by batch, then ``order`` (nulls last), then the old
    key, then every remaining column, and get ``prefix`` + the number padded
    with zeros to at least ``width`` digits.
    """
    tagged = [b.withColumn("__batch", F.lit(i)) for i, b in enumerate(batches)]
    out = tagged[0]
    for b in tagged[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    columns = [c for c in out.columns if c != "__batch"]
    rest = [c for c in columns if c not in (key, *order)]
    sort = [F.col("__batch"), *[F.col(c).asc_nulls_last() for c in [*order, key, *rest]]]
    numbered = with_positions(out, sort, name="__n")
    return numbered.withColumn(key, F.format_string(f"{prefix}%0{width}d", F.col("__n"))).select(
        *columns
    )


# ------------------------------------------------------------- planted defects

# How many rows of each defect to plant, and the audit check that must find them.
DEFECTS = {
    "duplicate_adjustments": ("duplicate_keys_financial_adjustments", 25),
    "null_trip_id": ("missing_trip_id", 30),
    "orphan_events": ("orphan_events", 10),
    "resolved_before_opened": ("resolved_before_opened", 10),
    "score_of_six": ("invalid_csat", 10),
}


def _pick(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """``n`` rows chosen by a seeded hash of ``key`` (a top-n, kept per partition)."""
    return df.orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key)).limit(n)


def plant_defects(t: Tables, counts: dict[str, int] | None = None, seed: int = DEFAULT_SEED) -> Tables:
    """The tables with exact numbers of known defects planted.

    Each planted row turns a row that passes its check into one that fails
    it, or adds a failing row, so the check's count rises by exactly the
    planted number: duplicated adjustment rows, tickets of known trips with
    the trip id blanked, events of a made-up ticket id, tickets resolved two
    hours before opening, and single survey responses scored 6.
    """
    n = {name: c for name, (_, c) in DEFECTS.items()}
    n.update(counts or {})
    adj = t.financial_adjustments
    dup = _pick(adj.where(F.col("adjustment_id").isNotNull()), "adjustment_id", n["duplicate_adjustments"], seed)
    adjustments = adj.unionByName(dup)

    tickets = t.support_tickets
    known_trip = tickets.join(t.trips.select("trip_id"), "trip_id", "left_semi")
    blank = _pick(known_trip, "ticket_id", n["null_trip_id"], seed).select("ticket_id", F.lit(True).alias("__blank"))
    timed = tickets.where(F.col("resolved_at") >= F.col("opened_at"))
    early = _pick(timed.join(blank, "ticket_id", "left_anti"), "ticket_id", n["resolved_before_opened"], seed + 1)
    early = early.select("ticket_id", F.lit(True).alias("__early"))
    tickets = (
        tickets.join(F.broadcast(blank), "ticket_id", "left")
        .join(F.broadcast(early), "ticket_id", "left")
        .withColumns(
            {
                "trip_id": F.when(F.col("__blank"), F.lit(None).cast("string")).otherwise(F.col("trip_id")),
                "resolved_at": F.when(
                    F.col("__early"), F.col("opened_at") - F.expr("INTERVAL 2 HOURS")
                ).otherwise(F.col("resolved_at")),
            }
        )
        .select(*t.support_tickets.columns)
    )

    events = t.support_events
    orphans = _pick(events, "event_id", n["orphan_events"], seed).withColumn(
        "__i", F.row_number().over(Window.orderBy("event_id"))
    )
    orphans = orphans.withColumns(
        {
            "event_id": F.format_string("PLANTED-EV-%d", F.col("__i")),
            "ticket_id": F.format_string("PLANTED-TICKET-%d", F.col("__i")),
        }
    ).select(*events.columns)
    events = events.unionByName(orphans)

    fb = t.customer_feedback
    single = fb.groupBy("feedback_id").agg(F.count(F.lit(1)).alias("__c")).where(F.col("__c") == 1)
    valid = fb.where(F.col("csat_score").between(1, 5)).join(single.select("feedback_id"), "feedback_id", "left_semi")
    six = _pick(valid, "feedback_id", n["score_of_six"], seed).select("feedback_id", F.lit(True).alias("__six"))
    fb = fb.join(F.broadcast(six), "feedback_id", "left").withColumn(
        "csat_score", F.when(F.col("__six"), F.lit(6)).otherwise(F.col("csat_score"))
    ).select(*t.customer_feedback.columns)

    return t.replace(
        financial_adjustments=adjustments,
        support_tickets=tickets,
        support_events=events,
        customer_feedback=fb,
    )


def plant_audit_defects(t: Tables, counts: dict[str, int] | None = None, seed: int = DEFAULT_SEED):
    """Plant the defects and audit before and after: each check must rise by the planted count."""
    n = {name: c for name, (_, c) in DEFECTS.items()}
    n.update(counts or {})
    spark = t.spark
    plan = spark.createDataFrame(
        [(d, check, n[d]) for d, (check, _) in DEFECTS.items()],
        "defect string, check_name string, planted long",
    )
    checks = [c for c, _ in DEFECTS.values() if not c.startswith("duplicate_keys_")]
    before = audit_counts(t, checks).withColumnRenamed("issue_count", "before")
    after = audit_counts(plant_defects(t, counts, seed), checks).withColumnRenamed("issue_count", "after")
    return (
        plan.join(before, "check_name")
        .join(after, "check_name")
        .select("defect", "check_name", "planted", "before", "after", (F.col("after") - F.col("before")).alias("found"))
    )


assign_experiment_job = job(assign_experiment_and_publish)
weighted_rider_draw_job = job(weighted_rider_draw)
plant_audit_defects_job = job(plant_audit_defects)
