"""Where support cost is highest above the average, and which part of it could be avoided."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rounding import money, round_ratio
from ..operators.events import labor_units
from ..operators.facts import cost_sixtieths, ticket_facts
from ..operators.feedback import responses_per_ticket
from ..operators.joins import left_join_nullable_key
from .base import Tables, job
from .cost_kpis import MONEY, dollars_from_sixtieths

TRIP_DIMENSIONS = ("city", "ride_type", "customer_segment")


def _by_subset(cells: DataFrame, columns: tuple[str, ...], measures: list[str]) -> DataFrame:
    """Sums of the measures for every subset of ``columns``; columns outside the subset are null.

    ``dimensions`` names the subset and ``trip_dimensions`` its part that describes trips.
    """
    subsets = [s for n in range(len(columns) + 1) for s in combinations(columns, n)]
    choices = F.array(
        *(
            F.struct(
                F.lit(",".join(s)).alias("dimensions"),
                F.lit(",".join(c for c in s if c in TRIP_DIMENSIONS)).alias("trip_dimensions"),
                *(F.when(F.lit(c in s), F.col(c)).alias(c) for c in columns),
            )
            for s in subsets
        )
    )
    rows = cells.select(*measures, F.inline(choices))
    return rows.groupBy("dimensions", "trip_dimensions", *columns).agg(*(F.sum(m).alias(m) for m in measures))


def intervention_priorities(t: Tables) -> DataFrame:
    """Support cost above the average, for each combination of city, ride type, segment and issue.

    The average is the cost per trip of all tickets, or of those with the
    row's issue, times the row's trips.  Trips and tickets are first reduced
    to one row per full combination; the subsets are formed from those.
    """
    riders = t.riders.select("rider_id", "customer_segment")
    trips = left_join_nullable_key(t.trips.select("trip_id", "rider_id", "city", "ride_type"), riders, "rider_id")
    costs = (
        ticket_facts(t, trips=False, labor=True, adjustments=True)
        .where(F.col("trip_id").isNotNull())
        .groupBy("trip_id", "issue_type")
        .agg(F.count(F.lit(1)).alias("tickets"), F.sum(cost_sixtieths()).alias("cost60"))
    )
    columns = (*TRIP_DIMENSIONS, "issue_type")
    ticket_cells = trips.join(costs, "trip_id").groupBy(*columns).agg(F.sum("tickets").alias("tickets"), F.sum("cost60").alias("cost60"))
    trip_cells = trips.groupBy(*TRIP_DIMENSIONS).agg(F.count(F.lit(1)).alias("trips"))
    # Each subset splits all trips and all tickets, so its rows add up to the totals.
    found = _by_subset(ticket_cells, columns, ["tickets", "cost60"]).where("dimensions <> ''")
    found = found.withColumn("all60", F.sum("cost60").over(Window.partitionBy("dimensions", "issue_type")))
    counted = _by_subset(trip_cells, TRIP_DIMENSIONS, ["trips"])
    counted = counted.withColumn("all_trips", F.sum("trips").over(Window.partitionBy("dimensions")))
    same = [F.col("f.trip_dimensions") == F.col("c.dimensions"), *(F.col(f"f.{c}").eqNullSafe(F.col(f"c.{c}")) for c in TRIP_DIMENSIONS)]
    excess = F.col("cost60") * F.col("all_trips") - F.col("all60") * F.col("trips")
    return found.alias("f").join(counted.alias("c"), same).select(
        *(F.col(f"f.{c}").alias(c) for c in ("dimensions", *columns)),
        "trips",
        "tickets",
        dollars_from_sixtieths(F.col("cost60")).alias("support_cost"),
        round_ratio(excess, F.lit(60) * F.col("all_trips"), 2, num_scale=4).cast(MONEY).alias("excess_cost"),
    )


def avoidable_support_costs(t: Tables) -> DataFrame:
    """Per ride type and issue: cost of repeat contacts, of work after escalations and of refunds above the fare.

    The parts don't overlap: the last two cover first contacts only.
    """
    events = t.support_events.where(F.col("ticket_id").isNotNull())
    escalated = events.where("escalation_flag").groupBy("ticket_id").agg(F.min("event_time").alias("escalated_at"))
    late = labor_units(events.join(escalated, "ticket_id").where("event_time >= escalated_at"), t.agents)
    facts = (
        ticket_facts(t, labor=True, adjustments=True)
        .where(F.col("trip_matched"))
        .join(late.withColumnRenamed("labor_units", "late_units"), "ticket_id", "left")
        .join(responses_per_ticket(t.customer_feedback), "ticket_id", "left")
    )
    first = F.col("parent_ticket_id").isNull()
    above_fare = F.when(first & (F.col("refund_amount") > F.col("fare_amount")), F.col("refund_amount") - F.col("fare_amount"))

    def total(part: Column) -> Column:
        return F.coalesce(F.sum(part), F.lit(0))

    return facts.groupBy("ride_type", "issue_type").agg(
        F.count(F.lit(1)).alias("support_tickets"),
        dollars_from_sixtieths(total(cost_sixtieths())).alias("total_support_cost"),
        dollars_from_sixtieths(total(F.when(~first, cost_sixtieths()))).alias("repeat_contact_cost"),
        dollars_from_sixtieths(total(F.when(first, F.col("late_units")))).alias("escalation_cost"),
        money(total(above_fare)).alias("excess_refund_cost"),
        F.try_divide(F.lit(100.0) * F.sum("satisfied"), F.sum("responses")).alias("csat_pct"),
    )


intervention_priorities_job = job(intervention_priorities)
avoidable_support_costs_job = job(avoidable_support_costs)
