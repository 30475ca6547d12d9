"""Ticket, trip and experiment marts.

The ticket mart is one wide row per ticket (per matching survey row when a
ticket has several), with trip context, repeat and escalation flags,
durations, rounded costs, satisfaction and quality flags.  The trip mart
rolls it up to every trip; the experiment mart attaches it to assignments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions.durations import minutes
from ..functions.rounding import money, round_ratio
from ..operators.facts import cost_sixtieths, ticket_facts
from ..operators.feedback import satisfied, valid_score
from .base import Tables, job
from .cost_kpis import dollars_from_sixtieths

TICKET_COLUMNS = [
    "ticket_id", "trip_id", "rider_id", "parent_ticket_id", "issue_type", "channel",
    "status", "initial_agent_id", "opened_at", "resolved_at", "priority",
]
TRIP_COLUMNS = [
    "trip_id", "rider_id", "city", "ride_type", "requested_at", "started_at",
    "completed_at", "cancelled_at", "trip_status", "fare_amount", "distance_km",
]
COST_COLUMNS = ["agent_labor_cost", "refund_cost", "appeasement_cost", "total_support_cost"]


def mart_ticket_performance(t: Tables, tickets: DataFrame | None = None) -> DataFrame:
    """One row per ticket row and matching survey row (29 columns).

    ``tickets`` restricts the mart to those ticket rows; their events,
    adjustments, children and survey rows are still read from ``t``.
    Survey rows are joined as they are, so a ticket with two responses gets
    two rows; costs keep their per-ticket values on each.
    """
    facts = ticket_facts(
        t, events=True, labor=True, adjustments=True, repeats=True, tickets=tickets
    )
    responses = t.customer_feedback.where(F.col("ticket_id").isNotNull()).select(
        "ticket_id", F.col("csat_score").alias("raw_score")
    )
    if tickets is not None:
        responses = responses.join(tickets.select("ticket_id"), "ticket_id", "left_semi")
    return ticket_mart_columns(facts.join(responses, "ticket_id", "left"))


def ticket_mart_columns(rows: DataFrame) -> DataFrame:
    """The mart's columns from unrounded ticket facts with trip context, paired with ``raw_score`` of each response."""
    score = F.col("raw_score")
    return rows.select(
        *TICKET_COLUMNS,
        "city",
        "ride_type",
        "trip_status",
        "fare_amount",
        "distance_km",
        F.col("parent_ticket_id").isNotNull().cast("int").alias("is_repeat_ticket"),
        F.col("had_repeat_window").cast("int").alias("had_repeat_contact"),
        F.col("was_escalated").cast("int").alias("was_escalated"),
        minutes(F.col("resolution_us")).alias("resolution_minutes"),
        F.col("total_handling_minutes").cast("decimal(20,2)").alias("total_handling_minutes"),
        dollars_from_sixtieths(F.col("labor_units")).alias("agent_labor_cost"),
        money(F.col("refund_amount")).alias("refund_cost"),
        money(F.col("appeasement_amount")).alias("appeasement_cost"),
        dollars_from_sixtieths(cost_sixtieths(all_types=False)).alias("total_support_cost"),
        valid_score(score).cast("int").alias("csat_score"),
        satisfied(score).cast("int").alias("csat_satisfied"),
        F.col("trip_id").isNull().cast("int").alias("missing_trip_flag"),
        F.coalesce(F.col("resolved_at") < F.col("opened_at"), F.lit(False))
        .cast("int")
        .alias("invalid_resolution_time_flag"),
    )


def roll_up_to_trips(trips: DataFrame, ticket_mart: DataFrame) -> DataFrame:
    """Every trip with the support activity of its ticket-mart rows (27 columns)."""
    m = ticket_mart.where(F.col("trip_id").isNotNull())
    per_trip = m.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("support_ticket_count"),
        F.count_if(F.col("parent_ticket_id").isNull()).alias("primary_ticket_count"),
        F.sum("is_repeat_ticket").cast("long").alias("repeat_ticket_count"),
        F.max("had_repeat_contact").alias("had_repeat_contact"),
        F.sum("was_escalated").cast("long").alias("escalated_ticket_count"),
        F.max("was_escalated").alias("had_escalation"),
        F.sum("total_handling_minutes").alias("total_handling_minutes"),
        F.avg("resolution_minutes").alias("avg_resolution_minutes"),
        *[F.sum(c).alias(c) for c in COST_COLUMNS],
        F.count("csat_score").alias("survey_response_count"),
        F.sum("csat_satisfied").cast("long").alias("satisfied_response_count"),
        F.sum("csat_score").cast("long").alias("csat_sum"),
    )
    joined = trips.select(*TRIP_COLUMNS).join(per_trip, "trip_id", "left")
    zero_long = F.lit(0).cast("long")
    return joined.select(
        *TRIP_COLUMNS,
        (F.coalesce("support_ticket_count", zero_long) > 0).cast("int").alias("had_support_contact"),
        F.coalesce("support_ticket_count", zero_long).alias("support_ticket_count"),
        F.coalesce("primary_ticket_count", zero_long).alias("primary_ticket_count"),
        F.coalesce("repeat_ticket_count", zero_long).alias("repeat_ticket_count"),
        F.coalesce("had_repeat_contact", F.lit(0)).cast("int").alias("had_repeat_contact"),
        F.coalesce("escalated_ticket_count", zero_long).alias("escalated_ticket_count"),
        F.coalesce("had_escalation", F.lit(0)).cast("int").alias("had_escalation"),
        money(F.coalesce("total_handling_minutes", F.lit(0))).alias("total_handling_minutes"),
        "avg_resolution_minutes",
        *[money(F.coalesce(c, F.lit(0))).alias(c) for c in COST_COLUMNS],
        F.coalesce("survey_response_count", zero_long).alias("survey_response_count"),
        F.coalesce("satisfied_response_count", zero_long).alias("satisfied_response_count"),
        round_ratio(F.col("csat_sum"), F.col("survey_response_count"), 0)
        .cast(DecimalType(10, 0))
        .alias("avg_csat_score"),
    )


def mart_trip_support_performance(t: Tables) -> DataFrame:
    return roll_up_to_trips(t.trips, mart_ticket_performance(t))


EXPERIMENT_TICKET_COLUMNS = [
    "trip_id", "rider_id", "city", "ride_type", "issue_type", "channel", "priority",
    "was_escalated", "had_repeat_contact", "resolution_minutes", "total_handling_minutes",
    *COST_COLUMNS, "csat_score", "csat_satisfied", "missing_trip_flag",
    "invalid_resolution_time_flag",
]


def attach_assignments(assignments: DataFrame, ticket_mart: DataFrame) -> DataFrame:
    """Assignment rows paired with their ticket-mart rows; unknown tickets drop out."""
    a = assignments.select(
        "assignment_id", "ticket_id", "experiment_name", "experiment_group", "assigned_at"
    )
    return a.join(ticket_mart.select("ticket_id", *EXPERIMENT_TICKET_COLUMNS), "ticket_id").select(
        "assignment_id", "ticket_id", "experiment_name", "experiment_group", "assigned_at",
        *EXPERIMENT_TICKET_COLUMNS,
    )


def mart_experiment_performance(t: Tables) -> DataFrame:
    """One row per (assignment, ticket-mart row) pair.  Only enrolled tickets are built."""
    enrolled = t.support_tickets.join(
        t.experiment_assignments.select("ticket_id").where(F.col("ticket_id").isNotNull()).distinct(),
        "ticket_id",
        "left_semi",
    )
    return attach_assignments(t.experiment_assignments, mart_ticket_performance(t, enrolled))


mart_ticket_performance_job = job(mart_ticket_performance)
mart_trip_support_performance_job = job(mart_trip_support_performance)
mart_experiment_performance_job = job(mart_experiment_performance)
