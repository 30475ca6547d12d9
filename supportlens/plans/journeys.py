"""How tickets move from step to step, and whether riders come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.durations import micros_between, minutes
from ..operators.facts import ticket_facts
from ..operators.joins import left_join_nullable_key
from ..operators.ordering import exact_quantiles, spread
from ..sources.tables import stored
from .base import Tables, job

RETURN_DAYS = 30
MICROS_PER_DAY = 86_400_000_000


def ticket_flow_transitions(t: Tables) -> DataFrame:
    """Per issue: which event follows which, how often, and how much of the tickets' time it takes.

    Events with the same id are copies and count once, the earliest; events
    of unknown tickets are left out.  Medians are exact, but no group's
    durations are held in one task.
    """
    copy = F.row_number().over(Window.partitionBy("ticket_id", "event_id").orderBy("event_time"))
    order = Window.partitionBy("ticket_id").orderBy("event_time", "event_id")
    events = t.support_events.select("ticket_id", "event_id", "event_time", "event_type")
    steps = (
        spread(events, events.count(), "ticket_id")
        .join(t.support_tickets.select("ticket_id", "issue_type"), "ticket_id")
        .withColumn("copy", copy)
        .where("copy = 1 or event_id is null")
        .select(
            "issue_type",
            F.col("event_type").alias("from_event"),
            F.lead("event_type").over(order).alias("to_event"),
            F.lead(F.lit(True)).over(order).alias("followed"),
            micros_between(F.col("event_time"), F.lead("event_time").over(order)).alias("us"),
        )
        .where("followed")
        .drop("followed")
    )
    steps = stored(steps, "ticket-steps")
    key = ["issue_type", "from_event", "to_event"]
    totals = steps.groupBy(*key).agg(F.count(F.lit(1)).alias("transitions"), F.sum("us").alias("us"))
    medians = exact_quantiles(steps, "us", [0.5], key).select(*(F.col(c).alias(f"m_{c}") for c in key), "q_0")
    same = [F.col(c).eqNullSafe(F.col(f"m_{c}")) for c in key]
    # The windows run over one row per kind of transition.
    of_event, of_issue = Window.partitionBy("issue_type", "from_event"), Window.partitionBy("issue_type")
    return totals.join(medians, same, "left").select(
        *key,
        "transitions",
        (F.lit(100.0) * F.col("transitions") / F.sum("transitions").over(of_event)).alias("next_share_pct"),
        minutes(F.col("q_0")).alias("median_minutes"),
        F.try_divide(F.lit(100.0) * F.col("us"), F.sum("us").over(of_issue)).alias("time_share_pct"),
    )


def _with_next_trip(trips: DataFrame) -> DataFrame:
    """``trips`` with ``next_us``, the microseconds until the rider's next later request.

    Riders' days are ordered apart from the trips within a day, so that a
    rider with a large share of all trips spreads over as many tasks as days.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    dated = trips.withColumns({"at": micros_between(epoch, F.col("requested_at")), "day": F.to_date("requested_at")})
    days = dated.where(F.col("rider_id").isNotNull()).groupBy("rider_id", "day").agg(F.min("at").alias("first_at"))
    next_day = F.lead("first_at").over(Window.partitionBy("rider_id").orderBy("day"))
    days = days.select("rider_id", "day", next_day.alias("next_day_at"))
    # In falling order, what lies before a row is later than it; equal times aren't.
    later = Window.partitionBy("rider_id", "day").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    same_day = F.when(F.col("rider_id").isNotNull(), F.min("at").over(later))
    found = dated.withColumn("same_day_at", same_day).join(days, ["rider_id", "day"], "left")
    return found.withColumn("next_us", F.coalesce("same_day_at", "next_day_at") - F.col("at"))


def rider_return_after_support(t: Tables, days: int = RETURN_DAYS) -> DataFrame:
    """How often riders ride again within ``days``, by ride type, segment and the support their trip needed.

    ``support`` is 'none', 'repeated' (two or more tickets), 'escalated' or
    'single'.  Only trips that lie ``days`` before the latest request count,
    as later ones had no time to be followed.
    """
    latest = t.trips.agg(F.max("requested_at")).first()[0]
    tickets = ticket_facts(t, trips=False, events=True).where(F.col("trip_id").isNotNull())
    contacts = tickets.groupBy("trip_id").agg(F.count(F.lit(1)).alias("tickets"), F.max("was_escalated").alias("escalated"))
    trips = _with_next_trip(t.trips.select("trip_id", "rider_id", "ride_type", "requested_at"))
    trips = trips.where(F.col("requested_at") <= F.lit(latest).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days)))
    trips = left_join_nullable_key(trips, t.riders.select("rider_id", "customer_segment"), "rider_id")
    support = (
        F.when(F.col("tickets").isNull(), "none").when(F.col("tickets") > 1, "repeated")
        .when(F.col("escalated") == 1, "escalated").otherwise("single")
    )
    back = F.when(F.col("next_us") <= days * MICROS_PER_DAY, F.col("next_us"))
    return (
        trips.join(contacts, "trip_id", "left")
        .groupBy("ride_type", "customer_segment", support.alias("support"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count(back).alias("returned_trips"),
            (F.lit(100.0) * F.count(back) / F.count(F.lit(1))).alias("return_rate_pct"),
            (F.avg(back) / F.lit(float(MICROS_PER_DAY))).alias("avg_days_to_return"),
        )
    )


ticket_flow_transitions_job = job(ticket_flow_transitions)
rider_return_after_support_job = job(rider_return_after_support)
