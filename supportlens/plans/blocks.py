"""Ticket-level building blocks exposed as jobs, and approximate summaries.

The approximate jobs are the scalable forms of two exact measures: sketches
that aggregate partially on every executor and merge in fixed memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.durations import MICROS_PER_MINUTE
from ..operators.adjustments import dedup_adjustments as _dedup
from ..operators.events import event_rollup
from ..operators.facts import ticket_facts, with_trip_context
from ..operators.feedback import csat_features as _csat_features
from ..operators.tickets import resolution_minutes, with_repeat_flags
from .base import Tables, job
from .support_kpis import RESOLVED

# Relative accuracy parameter of the quantile sketch: rank error is at most
# about 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
SKETCH_BITS = 14


def dedup_adjustments(t: Tables) -> DataFrame:
    """One row per adjustment id: the earliest created, ties broken by the other columns."""
    return _dedup(t.financial_adjustments)


def ticket_event_summary(t: Tables) -> DataFrame:
    """Every ticket: handling minutes (0 without events) and escalation flag."""
    return ticket_facts(t, trips=False, events=True).select(
        "ticket_id", "total_handling_minutes", "was_escalated"
    )


def repeat_contact_flags(t: Tables, days: int = 7) -> DataFrame:
    """Per ticket: 7-day window repeat flag and linked-child flag."""
    return with_repeat_flags(t.support_tickets.select("ticket_id"), days, t.support_tickets).select(
        "ticket_id",
        F.col("had_repeat_window").cast("int").alias("had_repeat_window"),
        F.col("had_repeat_linked").cast("int").alias("had_repeat_linked"),
    )


def ticket_resolution_minutes(t: Tables) -> DataFrame:
    """Per ticket: minutes from opening to resolution, null when unknown or negative."""
    return resolution_minutes(t.support_tickets)


def csat_features(t: Tables) -> DataFrame:
    """Per survey response: valid score, satisfied flag and sentiment from the score."""
    return _csat_features(t.customer_feedback)


def event_activity(t: Tables) -> DataFrame:
    """Per ticket id in the event log (known or not): events, minutes, escalation, last event."""
    return event_rollup(t.support_events)


def approx_resolution_percentiles(
    t: Tables, by=("issue_type",), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Sketch-based p50/p90/p99 of resolution minutes per group, with the exact count."""
    by = list(by)
    resolved = ticket_facts(t, trips=False).where(
        (F.col("status") == RESOLVED) & F.col("resolution_us").isNotNull()
    )
    mins = F.col("resolution_us") / F.lit(float(MICROS_PER_MINUTE))
    out = resolved.groupBy(*by).agg(
        F.count(F.lit(1)).alias("resolved_tickets"),
        F.percentile_approx(mins, [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return out.select(
        *by, "resolved_tickets", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def approx_distinct_contacting_riders(
    t: Tables, by=("city", "ride_type"), sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Tickets matched to a trip per group, with a sketched count of distinct riders.

    Sketches of 2**14 cells are exact for small groups and within 1-2% beyond.

    The sketch is built map-side, so a hot rider's many tickets cost nothing
    extra in the shuffle.
    """
    by = list(by)
    matched = with_trip_context(t.support_tickets, t.trips, ["city", "ride_type"]).where(
        F.col("trip_matched")
    )
    return matched.groupBy(*by).agg(
        F.count(F.lit(1)).alias("support_tickets"),
        F.hll_sketch_estimate(F.hll_sketch_agg("rider_id", F.lit(sketch_bits))).alias("approx_riders"),
    )


dedup_adjustments_job = job(dedup_adjustments)
ticket_event_summary_job = job(ticket_event_summary)
repeat_contact_flags_job = job(repeat_contact_flags)
ticket_resolution_minutes_job = job(ticket_resolution_minutes)
csat_features_job = job(csat_features)
approx_resolution_percentiles_job = job(approx_resolution_percentiles)
approx_distinct_contacting_riders_job = job(approx_distinct_contacting_riders)
