"""Data-quality audit of the eight support tables.

A rule is a value: a check name, the frame it inspects and a predicate on
that frame's rows.  Foreign keys become match flags from one left join per
referenced key, so every rule over a frame is a ``count_if`` and all rules of
a frame are counted in a single aggregate (one scan per frame, not one per
rule).  A null predicate is not a violation.  Key policies differ per rule:
an *optional* reference skips null keys, a *required* one counts them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.feedback import CSAT_MAX, CSAT_MIN
from ..operators.joins import left_join_nullable_key
from ..sources.catalog import publish_table
from ..sources.schemas import PRIMARY_KEYS, TABLE_NAMES
from .base import Tables, job

EXPERIMENT_LAUNCH = datetime(2026, 4, 1, 0, 0, 0)
ARMS = ("Control", "Treatment")
# Issue types eligible for the guided-workflow experiment.
ELIGIBLE_ISSUES = ("pickup_issue", "vehicle_access_issue", "trip_status_issue", "cancellation_issue")
EXPECTED_AGENTLESS_TYPE = "customer_reply"


def _keys(df: DataFrame, key: str, flag: str) -> DataFrame:
    """The non-null keys of a referenced table, each once, with a match flag."""
    return df.where(F.col(key).isNotNull()).select(key).distinct().withColumn(flag, F.lit(True))


def _matched(frame: DataFrame, col: str, ref: DataFrame, ref_key: str, flag: str) -> DataFrame:
    """``frame`` with ``flag`` true where ``col`` names an existing ``ref_key``."""
    right = _keys(ref, ref_key, flag)
    joined = left_join_nullable_key(frame, right, col, ref_key)
    return joined.withColumn(flag, F.coalesce(flag, F.lit(False)))


def _ticket_of_assignment(assignments: DataFrame, t: Tables) -> DataFrame:
    """Assignments with their ticket's issue and trip."""
    tickets = t.support_tickets.select(
        "ticket_id",
        F.col("issue_type").alias("ticket_issue"),
        F.col("trip_id").alias("ticket_trip"),
        F.lit(True).alias("ticket_found"),
    )
    return left_join_nullable_key(assignments, tickets, "ticket_id").withColumn(
        "ticket_found", F.coalesce("ticket_found", F.lit(False))
    )


def _trip(rows: DataFrame, t: Tables, key: str, column: str, name: str) -> DataFrame:
    """``rows`` with one column of the trip that ``key`` names, and ``trip_found``."""
    trips = t.trips.select("trip_id", F.col(column).alias(name), F.lit(True).alias("trip_found"))
    return left_join_nullable_key(rows, trips, key, "trip_id").withColumn(
        "trip_found", F.coalesce("trip_found", F.lit(False))
    )


def _parent(tickets: DataFrame, t: Tables) -> DataFrame:
    parents = t.support_tickets.select(F.col("ticket_id").alias("parent_ticket_id"))
    return _matched(tickets, "parent_ticket_id", parents, "parent_ticket_id", "parent_found")


# What rules look up in other tables, by inspected table.  Each lookup is a join,
# made only for the rules that need it; later ones may build on earlier ones.
LOOKUPS: dict[str, dict[str, Callable[[DataFrame, Tables], DataFrame]]] = {
    "support_tickets": {
        "trip": lambda f, t: _matched(f, "trip_id", t.trips, "trip_id", "trip_found"),
        "parent": _parent,
        "agent": lambda f, t: _matched(f, "initial_agent_id", t.agents, "agent_id", "initial_agent_found"),
    },
    "support_events": {
        "ticket": lambda f, t: _matched(f, "ticket_id", t.support_tickets, "ticket_id", "ticket_found"),
        "agent": lambda f, t: _matched(f, "agent_id", t.agents, "agent_id", "agent_found"),
    },
    "financial_adjustments": {
        "ticket": lambda f, t: _matched(f, "ticket_id", t.support_tickets, "ticket_id", "ticket_found"),
        "trip": lambda f, t: _trip(f, t, "trip_id", "fare_amount", "trip_fare"),
    },
    "customer_feedback": {
        "ticket": lambda f, t: _matched(f, "ticket_id", t.support_tickets, "ticket_id", "ticket_found"),
        "rider": lambda f, t: _matched(f, "rider_id", t.riders, "rider_id", "rider_found"),
    },
    "experiment_assignments": {
        "ticket": _ticket_of_assignment,
        "trip": lambda f, t: _trip(f, t, "ticket_trip", "ride_type", "trip_ride_type"),
    },
}


@dataclass(frozen=True)
class Rule:
    """A check counted as rows of ``frame`` where ``predicate`` is true, after the lookups it ``needs``."""

    name: str
    frame: str
    predicate: Callable[[], Column]
    needs: tuple[str, ...] = ()


def _frame(t: Tables, frame: str, rules: list[Rule]) -> DataFrame:
    """The table with the columns that these rules look up."""
    needed = {name for r in rules for name in r.needs}
    rows = t.table(frame)
    for name, look_up in LOOKUPS.get(frame, {}).items():
        if name in needed:
            rows = look_up(rows, t)
    return rows


def _c(name: str) -> Column:
    return F.col(name)


def _completed() -> Column:
    return _c("trip_status") == "completed"


def _cancelled() -> Column:
    return _c("trip_status") == "cancelled"

RULES: tuple[Rule, ...] = (
    Rule("missing_trip_id", "support_tickets", lambda: _c("trip_id").isNull()),
    Rule("ticket_trip_fk", "support_tickets", lambda: _c("trip_id").isNotNull() & ~_c("trip_found"), needs=("trip",)),
    Rule(
        "orphan_events",
        "support_events",
        lambda: _c("ticket_id").isNotNull() & ~_c("ticket_found"),
        needs=("ticket",),
    ),
    Rule("resolved_before_opened", "support_tickets", lambda: _c("resolved_at") < _c("opened_at")),
    Rule(
        "invalid_csat",
        "customer_feedback",
        lambda: _c("csat_score").isNotNull() & ~_c("csat_score").between(CSAT_MIN, CSAT_MAX),
    ),
    Rule("self_parent_tickets", "support_tickets", lambda: _c("parent_ticket_id") == _c("ticket_id")),
    Rule("repeat_tickets", "support_tickets", lambda: _c("parent_ticket_id").isNotNull()),
    Rule(
        "parent_ticket_fk",
        "support_tickets",
        lambda: _c("parent_ticket_id").isNotNull() & ~_c("parent_found"),
        needs=("parent",),
    ),
    Rule(
        "completed_trip_state",
        "trips",
        lambda: _completed()
        & (_c("started_at").isNull() | _c("completed_at").isNull() | _c("cancelled_at").isNotNull()),
    ),
    Rule(
        "trip_time_order",
        "trips",
        lambda: _completed()
        & (
            F.coalesce(_c("started_at") < _c("requested_at"), F.lit(False))
            | F.coalesce(_c("completed_at") < _c("started_at"), F.lit(False))
        ),
    ),
    Rule(
        "cancelled_trip_state",
        "trips",
        lambda: _cancelled() & (_c("cancelled_at").isNull() | _c("completed_at").isNotNull()),
    ),
    Rule("feedback_ticket_fk", "customer_feedback", lambda: ~_c("ticket_found"), needs=("ticket",)),
    Rule("feedback_rider_fk", "customer_feedback", lambda: ~_c("rider_found"), needs=("rider",)),
    Rule("assignment_ticket_fk", "experiment_assignments", lambda: ~_c("ticket_found"), needs=("ticket",)),
    Rule(
        "pre_launch_assignments",
        "experiment_assignments",
        lambda: _c("assigned_at") < F.lit(EXPERIMENT_LAUNCH).cast("timestamp_ntz"),
    ),
    Rule(
        "invalid_arm",
        "experiment_assignments",
        lambda: _c("experiment_group").isNotNull() & ~_c("experiment_group").isin(*ARMS),
    ),
    Rule(
        "ineligible_issue",
        "experiment_assignments",
        lambda: _c("ticket_found")
        & _c("ticket_issue").isNotNull()
        & ~_c("ticket_issue").isin(*ELIGIBLE_ISSUES),
        needs=("ticket",),
    ),
    Rule(
        "non_av_assignment",
        "experiment_assignments",
        lambda: _c("ticket_found")
        & _c("trip_found")
        & _c("trip_ride_type").isNotNull()
        & (_c("trip_ride_type") != "AV"),
        needs=("ticket", "trip"),
    ),
    Rule(
        "unverifiable_assignment",
        "experiment_assignments",
        lambda: _c("ticket_found") & (_c("ticket_trip").isNull() | ~_c("trip_found")),
        needs=("ticket", "trip"),
    ),
    Rule("adjustment_ticket_fk", "financial_adjustments", lambda: ~_c("ticket_found"), needs=("ticket",)),
    Rule("adjustment_trip_fk", "financial_adjustments", lambda: ~_c("trip_found"), needs=("trip",)),
    Rule("nonpositive_amount", "financial_adjustments", lambda: _c("amount") <= 0),
    Rule(
        "refund_above_fare",
        "financial_adjustments",
        lambda: (_c("adjustment_type") == "refund") & _c("trip_found") & (_c("amount") > _c("trip_fare")),
        needs=("trip",),
    ),
    Rule("event_agent_fk", "support_events", lambda: _c("agent_id").isNotNull() & ~_c("agent_found"), needs=("agent",)),
    Rule("initial_agent_fk", "support_tickets", lambda: ~_c("initial_agent_found"), needs=("agent",)),
    Rule(
        "agentless_non_reply_events",
        "support_events",
        lambda: _c("agent_id").isNull()
        & ~F.coalesce(_c("event_type") == EXPECTED_AGENTLESS_TYPE, F.lit(False)),
    ),
)

RULES_BY_NAME = {r.name: r for r in RULES}


def duplicate_count_name(table: str) -> str:
    return f"duplicate_keys_{table}"


def _frame_counts(t: Tables, frame: str, rules: list[Rule], duplicates: bool) -> DataFrame:
    """One aggregate over a frame: each rule's count (and the surplus-key count)."""
    aggs = [F.count_if(F.coalesce(r.predicate(), F.lit(False))).alias(r.name) for r in rules]
    source = _frame(t, frame, rules)
    if duplicates:
        key = PRIMARY_KEYS[frame]
        aggs.append(
            (F.count(F.lit(1)) - F.count_distinct(F.col(key))).alias(duplicate_count_name(frame))
        )
    names = [r.name for r in rules] + ([duplicate_count_name(frame)] if duplicates else [])
    counts = source.agg(*aggs)
    return counts.unpivot([], names, "check_name", "issue_count")


def audit_counts(t: Tables, checks: list[str] | None = None, duplicates: bool = True) -> DataFrame:
    """``(check_name, issue_count)`` for the chosen checks (all by default).

    ``duplicates`` adds the surplus-key count of all eight tables.
    """
    wanted = [RULES_BY_NAME[c] for c in checks] if checks is not None else list(RULES)
    by_frame: dict[str, list[Rule]] = {}
    for r in wanted:
        by_frame.setdefault(r.frame, []).append(r)
    frames = set(by_frame) | (set(TABLE_NAMES) if duplicates else set())
    parts = []
    for frame in [f for f in TABLE_NAMES if f in frames]:
        rules = by_frame.get(frame, [])
        if not rules:
            # A duplicate count alone needs only the table's key column.
            key = PRIMARY_KEYS[frame]
            parts.append(
                t.table(frame)
                .agg((F.count(F.lit(1)) - F.count_distinct(F.col(key))).alias("issue_count"))
                .select(F.lit(duplicate_count_name(frame)).alias("check_name"), "issue_count")
            )
        else:
            parts.append(_frame_counts(t, frame, rules, duplicates))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", F.col("issue_count").cast("long").alias("issue_count"))


def offending_rows(t: Tables, frame: str, checks: list[str] | None = None) -> DataFrame:
    """The frame's rows that break at least one rule, one row per (row, broken rule)."""
    rules = [r for r in RULES if r.frame == frame and (checks is None or r.name in checks)]
    source = _frame(t, frame, rules)
    broken = F.filter(
        F.array(*[F.when(F.coalesce(r.predicate(), F.lit(False)), F.lit(r.name)) for r in rules]),
        lambda x: x.isNotNull(),
    )
    base_cols = t.table(frame).columns
    return (
        source.select(*base_cols, broken.alias("broken"))
        .where(F.size("broken") > 0)
        .select(*base_cols, F.explode("broken").alias("check_name"))
    )


def data_quality_audit(t: Tables) -> DataFrame:
    """Run every rule, publish each frame's offending rows and the summary as tables.

    Tables: ``dq_offending_<table>`` (partitioned by check_name),
    ``dq_duplicate_key_values`` and ``dq_summary``.  Each frame is scanned
    once: its offending rows are written, and the summary counts them per
    check from the written tables; checks with nothing to report get 0.
    Dirty rows are reported, never removed.  Returns the published summary.
    """
    spark = t.spark
    counted = []
    for frame in sorted({r.frame for r in RULES}):
        written = publish_table(offending_rows(t, frame), f"dq_offending_{frame}", partition_by=["check_name"])
        counted.append(written.groupBy("check_name").agg(F.count(F.lit(1)).alias("found")))
    publish_table(duplicate_keys(t), "dq_duplicate_key_values")
    found = counted[0]
    for c in counted[1:]:
        found = found.unionByName(c)
    names = spark.createDataFrame([(r.name,) for r in RULES], "check_name string")
    rule_counts = names.join(found, "check_name", "left").select(
        "check_name", F.coalesce("found", F.lit(0)).cast("long").alias("issue_count")
    )
    summary = duplicate_counts(t).unionByName(rule_counts)
    return publish_table(summary, "dq_summary")


# ---------------------------------------------------------------- single checks


def _count_plan(names: list[str]) -> Callable[[Tables], DataFrame]:
    def plan(t: Tables) -> DataFrame:
        return audit_counts(t, names, duplicates=False)

    return plan


def duplicate_counts(t: Tables) -> DataFrame:
    """Surplus rows per primary key: rows − distinct non-null keys, for all eight tables."""
    return audit_counts(t, [], duplicates=True)


# Extra key columns checked for repeats besides each table's first column
# (one survey response per ticket is expected).
EXTRA_DUPLICATE_KEYS = (("customer_feedback", "ticket_id"),)


def duplicate_keys(t: Tables) -> DataFrame:
    """Key values seen in two or more rows (all null keys of a column form one value)."""
    parts = []
    for table, key in [(n, PRIMARY_KEYS[n]) for n in TABLE_NAMES] + list(EXTRA_DUPLICATE_KEYS):
        counts = t.table(table).groupBy(key).agg(F.count(F.lit(1)).alias("duplicate_num"))
        parts.append(
            counts.where(F.col("duplicate_num") > 1).select(
                F.lit(table).alias("table_name"),
                F.lit(key).alias("key_column"),
                F.col(key).cast("string").alias("key_value"),
                "duplicate_num",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_trip_detail(t: Tables) -> DataFrame:
    """Tickets without a trip id, by opening time."""
    return t.support_tickets.where(F.col("trip_id").isNull()).orderBy("opened_at", "ticket_id")


def orphan_event_detail(t: Tables) -> DataFrame:
    """Events whose ticket does not exist, null ticket ids included."""
    return t.support_events.join(
        t.support_tickets.select("ticket_id"), "ticket_id", "left_anti"
    ).select(*t.support_events.columns)


def resolved_before_opened_detail(t: Tables) -> DataFrame:
    """Tickets resolved before opening, with their (negative) minutes."""
    us = F.timestamp_diff("MICROSECOND", F.col("opened_at"), F.col("resolved_at"))
    return t.support_tickets.where(F.col("resolved_at") < F.col("opened_at")).select(
        "ticket_id", "opened_at", "resolved_at", (us / F.lit(60_000_000.0)).alias("resolution_minutes")
    )


def invalid_csat_by_value(t: Tables) -> DataFrame:
    fb = t.customer_feedback
    return (
        fb.where(F.col("csat_score").isNotNull() & ~F.col("csat_score").between(CSAT_MIN, CSAT_MAX))
        .groupBy("csat_score")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def arm_split(t: Tables) -> DataFrame:
    return t.experiment_assignments.groupBy("experiment_group").agg(
        F.count(F.lit(1)).alias("assignment_count")
    )


def adjustment_types(t: Tables) -> DataFrame:
    return (
        t.financial_adjustments.groupBy("adjustment_type")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.desc("row_count"), F.asc_nulls_last("adjustment_type"))
    )


def agentless_events(t: Tables) -> DataFrame:
    return (
        t.support_events.where(F.col("agent_id").isNull())
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def _count_and_list(check: str, listing: Callable[[Tables], DataFrame]) -> Callable[[Tables], DataFrame]:
    """The count of one check, after publishing its rows for review as ``dq_list_<check>``."""

    def plan(t: Tables) -> DataFrame:
        publish_table(listing(t), f"dq_list_{check}")
        return audit_counts(t, [check], duplicates=False)

    return plan


data_quality_audit_job = job(data_quality_audit)
dq_duplicate_keys_job = job(duplicate_keys)
dq_duplicate_counts_job = job(duplicate_counts)
dq_missing_trip_job = job(_count_and_list("missing_trip_id", missing_trip_detail))
dq_ticket_trip_fk_job = job(_count_plan(["ticket_trip_fk"]))
dq_orphan_events_job = job(_count_and_list("orphan_events", orphan_event_detail))
dq_resolved_before_opened_job = job(_count_and_list("resolved_before_opened", resolved_before_opened_detail))
dq_invalid_csat_job = job(_count_and_list("invalid_csat", invalid_csat_by_value))
dq_ticket_hierarchy_job = job(_count_plan(["self_parent_tickets", "repeat_tickets", "parent_ticket_fk"]))
dq_trip_state_job = job(_count_plan(["completed_trip_state", "trip_time_order", "cancelled_trip_state"]))
dq_feedback_fk_job = job(_count_plan(["feedback_ticket_fk", "feedback_rider_fk"]))
dq_assignment_integrity_job = job(
    _count_plan(["assignment_ticket_fk", "pre_launch_assignments", "invalid_arm"])
)
dq_assignment_eligibility_job = job(
    _count_plan(["ineligible_issue", "non_av_assignment", "unverifiable_assignment"])
)
dq_adjustment_fk_job = job(_count_plan(["adjustment_ticket_fk", "adjustment_trip_fk"]))
dq_nonpositive_amount_job = job(_count_plan(["nonpositive_amount"]))
dq_refund_above_fare_job = job(_count_plan(["refund_above_fare"]))
dq_agent_fk_job = job(_count_plan(["event_agent_fk", "initial_agent_fk"]))
dq_arm_split_job = job(arm_split)
dq_adjustment_types_job = job(adjustment_types)
dq_agentless_events_job = job(agentless_events)
