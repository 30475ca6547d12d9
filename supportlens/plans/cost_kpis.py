"""Cost KPIs: labor, refunds and credits per ticket, per trip group and per 1,000 trips.

Labor is Σ handling minutes × the event agent's hourly rate, divided by 60
once, at the end, so half-cents round exactly.  Adjustments are
de-duplicated first.  Every money value is rounded once, from exact parts,
half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions.rounding import money, round_ratio
from ..operators.adjustments import REFUND, adjustment_totals, dedup_adjustments
from ..operators.events import labor_units
from ..operators.facts import cost_sixtieths, ticket_facts
from .base import Tables, group_columns, job
from .support_kpis import distinct_trips

MONEY = DecimalType(20, 2)


def dollars_from_sixtieths(sixtieths, per=None, factor: int = 1):
    """Round an exact ``cost × 60`` (4 fraction digits) to dollars, optionally per ``per``."""
    den = F.lit(60) if per is None else F.lit(60) * per
    return round_ratio(sixtieths, den, 2, factor=factor, num_scale=4).cast(MONEY)


def labor_cost_per_ticket(t: Tables) -> DataFrame:
    """Labor of each known ticket that has events of known agents."""
    units = labor_units(t.support_events, t.agents)
    known = units.join(t.support_tickets.select("ticket_id"), "ticket_id", "left_semi")
    return known.select(
        "ticket_id", dollars_from_sixtieths(F.col("labor_units")).alias("agent_labor_cost")
    )


def adjustment_cost_per_ticket(t: Tables) -> DataFrame:
    """De-duplicated adjustments of every type per ticket id, orphans included."""
    totals = dedup_adjustments(t.financial_adjustments).groupBy("ticket_id").agg(
        F.sum("amount").alias("amount")
    )
    return totals.select("ticket_id", money(F.col("amount")).alias("adjustment_cost")).orderBy(
        F.desc_nulls_last("adjustment_cost"), F.asc_nulls_last("ticket_id")
    )


def adjustment_split_per_ticket(t: Tables) -> DataFrame:
    """Refund, appeasement credit and their sum per ticket id, after de-duplication."""
    totals = adjustment_totals(dedup_adjustments(t.financial_adjustments))
    return totals.select(
        "ticket_id",
        money(F.col("refund_amount")).alias("refund_cost"),
        money(F.col("appeasement_amount")).alias("appeasement_cost"),
        money(F.col("refund_amount") + F.col("appeasement_amount")).alias("total_adjustment_cost"),
    )


def support_cost_per_ticket(t: Tables) -> DataFrame:
    """Every ticket: labor, refund, appeasement (0 when absent) and their total."""
    facts = ticket_facts(t, trips=False, labor=True, adjustments=True)
    return facts.select(
        "ticket_id",
        dollars_from_sixtieths(F.col("labor_units")).alias("agent_labor_cost"),
        money(F.col("refund_amount")).alias("refund_cost"),
        money(F.col("appeasement_amount")).alias("appeasement_cost"),
        dollars_from_sixtieths(cost_sixtieths(all_types=False)).alias("total_support_cost"),
    ).orderBy(F.desc_nulls_last("total_support_cost"), F.asc_nulls_last("ticket_id"))


def trip_cost_sixtieths(t: Tables) -> DataFrame:
    """Per trip id: Σ cost × 60 of the tickets naming it (labor + all adjustment types)."""
    facts = ticket_facts(t, trips=False, labor=True, adjustments=True)
    return facts.where(F.col("trip_id").isNotNull()).groupBy("trip_id").agg(F.sum(cost_sixtieths()).alias("cost60"))


def cost_per_1000_trips(t: Tables, by=("ride_type",)) -> DataFrame:
    """Support cost per 1,000 trips per group of trips; trips without tickets count, copies of a trip once."""
    by = group_columns(by)
    trips = distinct_trips(t.trips, by).join(trip_cost_sixtieths(t), "trip_id", "left")
    out = trips.groupBy(*by).agg(
        F.count("trip_id").alias("total_trips"),
        F.coalesce(F.sum("cost60"), F.lit(0)).alias("cost60"),
    )
    return out.select(
        *by,
        "total_trips",
        dollars_from_sixtieths(F.col("cost60")).alias("total_support_cost"),
        dollars_from_sixtieths(F.col("cost60"), per=F.col("total_trips"), factor=1000).alias(
            "support_cost_per_1000_trips"
        ),
    )


def cost_per_1000_trips_by_ride_type(t: Tables) -> DataFrame:
    return cost_per_1000_trips(t, ["ride_type"]).orderBy(
        F.desc_nulls_last("support_cost_per_1000_trips"), F.asc_nulls_last("ride_type")
    )


def refund_totals(t: Tables, types=(REFUND,)) -> DataFrame:
    """One row: Σ de-duplicated amounts of the given types (null if none), orphans included."""
    deduped = dedup_adjustments(t.financial_adjustments)
    return deduped.where(F.col("adjustment_type").isin(list(types))).agg(
        F.sum("amount").alias("total_refund")
    )


def refund_cost_per_ticket(t: Tables, types=(REFUND,)) -> DataFrame:
    """All refunds ÷ all ticket rows; no row at all when there are no tickets."""
    tickets = t.support_tickets.agg(F.count(F.lit(1)).alias("support_tickets")).where(
        F.col("support_tickets") > 0
    )
    one_row = refund_totals(t, types).crossJoin(tickets)
    return one_row.select(
        money(F.col("total_refund")).alias("total_refund_cost"),
        "support_tickets",
        round_ratio(F.col("total_refund"), F.col("support_tickets"), 2, num_scale=2)
        .cast(MONEY)
        .alias("refund_cost_per_ticket"),
    )


def refund_cost_by_ride_type(t: Tables, by=("ride_type",)) -> DataFrame:
    """Tickets matched to a trip: count, refund total (0 if none) and refund per ticket."""
    by = group_columns(by)
    facts = ticket_facts(t, adjustments=True).where(F.col("trip_matched"))
    out = facts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("support_tickets"),
        F.sum("refund_amount").alias("refunds"),
    )
    return out.select(
        *by,
        "support_tickets",
        money(F.col("refunds")).alias("total_refund_cost"),
        round_ratio(F.col("refunds"), F.col("support_tickets"), 2, num_scale=2)
        .cast(MONEY)
        .alias("refund_cost_per_ticket"),
    )


labor_cost_per_ticket_job = job(labor_cost_per_ticket)
adjustment_cost_per_ticket_job = job(adjustment_cost_per_ticket)
adjustment_split_per_ticket_job = job(adjustment_split_per_ticket)
support_cost_per_ticket_job = job(support_cost_per_ticket)
cost_per_1000_trips_by_ride_type_job = job(cost_per_1000_trips_by_ride_type)
refund_cost_per_ticket_job = job(refund_cost_per_ticket)
refund_cost_by_ride_type_job = job(refund_cost_by_ride_type)
