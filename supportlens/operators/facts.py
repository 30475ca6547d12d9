"""The unrounded ticket-grain fact frame most KPIs and marts are built from.

Children (events, adjustments, repeat contacts) are reduced to one row per
ticket id *before* they meet the tickets, so sums never fan out, and every
such join is keyed on ``ticket_id``: Spark shuffles the tickets once and the
pre-aggregated children once each, then chains the sort-merge joins on the
same partitioning.  Trip context is joined on ``trip_id`` before that.
Each part is optional, so a job that needs no cost never reads the event log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.durations import valid_micros
from ..sources.tables import Tables
from .adjustments import adjustment_totals, dedup_adjustments
from .events import event_rollup, labor_units, ticket_work
from .joins import left_join_nullable_key
from .tickets import repeat_contact_flags

TRIP_CONTEXT = ["city", "ride_type", "trip_status", "fare_amount", "distance_km"]


def _zero_money():
    return F.lit(0).cast("decimal(10,2)")


def with_trip_context(tickets: DataFrame, trips: DataFrame, columns=TRIP_CONTEXT) -> DataFrame:
    """Tickets with the columns of the trip their ``trip_id`` names, plus ``trip_matched``.

    Tickets with a null ``trip_id`` match nothing; the join spreads them over
    all partitions instead of hashing them into one.
    """
    right = trips.select("trip_id", *columns, F.lit(True).alias("trip_matched"))
    joined = left_join_nullable_key(tickets, right, "trip_id")
    return joined.withColumn("trip_matched", F.coalesce("trip_matched", F.lit(False)))


def ticket_facts(
    t: Tables,
    *,
    trips: bool = True,
    events: bool = False,
    labor: bool = False,
    adjustments: bool = False,
    repeats: bool = False,
    tickets: DataFrame | None = None,
) -> DataFrame:
    """One row per ticket row with the requested unrounded measures.

    Always: the ticket's columns and ``resolution_us`` (microseconds from
    open to resolve, null when unknown or negative).
    trips: ``city, ride_type, trip_status, fare_amount, distance_km, trip_matched``.
    events: ``total_handling_minutes`` (0 without events), ``was_escalated`` (0/1).
    labor: ``labor_units`` = Σ minutes × hourly rate (0 without priced events),
      ``labor_known`` whether any priced event had minutes.
    adjustments: de-duplicated ``refund_amount``, ``appeasement_amount``,
      ``all_types_amount`` (0 when none).
    repeats: ``had_repeat_window``, ``had_repeat_linked`` (0/1).
    ``tickets`` restricts the frame to those ticket rows, and only their
    events, adjustments and repeat contacts are aggregated: rebuilding a few
    tickets costs a scan of the children, not an aggregation of all of them.
    """
    all_tickets = t.support_tickets
    base = all_tickets if tickets is None else tickets
    events_log = t.support_events
    adjustments_raw = t.financial_adjustments
    if tickets is not None:
        # Only the children of the chosen tickets are aggregated: events and
        # repeat contacts by ticket id, adjustments by every row of an
        # adjustment id seen on a chosen ticket (de-duplication needs them all).
        scope = tickets.select("ticket_id")
        events_log = events_log.join(scope, "ticket_id", "left_semi")
        touched_ids = adjustments_raw.join(scope, "ticket_id", "left_semi").select("adjustment_id").distinct()
        adjustments_raw = adjustments_raw.alias("a").join(
            touched_ids.alias("b"), F.col("a.adjustment_id").eqNullSafe(F.col("b.adjustment_id")), "left_semi"
        )
    base = base.withColumn(
        "resolution_us", valid_micros(F.col("opened_at"), F.col("resolved_at"))
    )
    if trips:
        base = with_trip_context(base, t.trips)
    if events or labor:
        if events and labor:
            work = ticket_work(events_log, t.agents)
        elif labor:
            work = labor_units(events_log, t.agents)
        else:
            work = event_rollup(events_log).select("ticket_id", "total_handling_minutes", "was_escalated")
        base = base.join(work, "ticket_id", "left")
    if events:
        base = base.withColumns(
            {
                "total_handling_minutes": F.coalesce(
                    "total_handling_minutes", _zero_money()
                ).cast("decimal(20,2)"),
                "was_escalated": F.coalesce("was_escalated", F.lit(0)),
            }
        )
    if labor:
        base = base.withColumns(
            {
                "labor_known": F.col("labor_units").isNotNull(),
                "labor_units": F.coalesce("labor_units", F.lit(0).cast("decimal(10,4)")),
            }
        )
    if adjustments:
        totals = adjustment_totals(dedup_adjustments(adjustments_raw))
        base = base.join(totals.where(F.col("ticket_id").isNotNull()), "ticket_id", "left")
        base = base.withColumns(
            {c: F.coalesce(c, _zero_money()) for c in ["refund_amount", "appeasement_amount", "all_types_amount"]}
        )
    if repeats:
        family = all_tickets
        if tickets is not None:
            # Parents in scope and the children that name them.
            ids = tickets.select("ticket_id")
            family = all_tickets.join(ids, "ticket_id", "left_semi").unionByName(
                all_tickets.join(ids.withColumnRenamed("ticket_id", "parent_ticket_id"), "parent_ticket_id", "left_semi")
                .select(*all_tickets.columns)
            )
        flags = repeat_contact_flags(family)
        base = base.join(flags, "ticket_id", "left").fillna(
            0, subset=["had_repeat_window", "had_repeat_linked"]
        )
    return base


def cost_sixtieths(all_types: bool = True):
    """A ticket's cost × 60 as an exact decimal (4 fraction digits).

    Labor is priced in rate-minutes, so cost × 60 = labor_units + 60 × amounts
    stays exact; dividing by 60 happens once, at rounding time.
    ``all_types`` counts every adjustment type; otherwise refunds and
    appeasement credits only.
    """
    amounts = (
        F.col("all_types_amount")
        if all_types
        else F.col("refund_amount") + F.col("appeasement_amount")
    )
    return F.col("labor_units") + F.lit(60) * amounts
