"""Trends and drivers of support cost over trip groups.

These answer whether rising support cost comes from more trips or from
worse unit performance, and which customer groups drive it.  Each groups
trips by columns derived from the trip (its month) or its rider (segment,
home city); contacts and costs reach a trip through the ticket's trip id,
and trips without tickets stay in the denominators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.durations import MICROS_PER_MINUTE, minutes, valid_micros
from ..functions.rounding import pct, ratio_double
from ..operators.adjustments import adjustment_totals, dedup_adjustments
from ..operators.facts import cost_sixtieths, ticket_facts
from ..operators.feedback import satisfied, valid_score
from ..operators.joins import left_join_nullable_key
from .base import Tables, group_columns, job
from .cost_kpis import dollars_from_sixtieths, trip_cost_sixtieths
from .quality import ELIGIBLE_ISSUES, EXPERIMENT_LAUNCH
from .support_kpis import tickets_per_trip


def trip_group_kpis(trips: DataFrame, t: Tables, by) -> DataFrame:
    """Per group of ``trips``: trips, contacts, contacts per 1,000, cost and cost per 1,000.

    Ticket counts and costs are first reduced to one row per trip id, then
    joined to the trips once.
    """
    by = group_columns(by)
    per_trip = tickets_per_trip(t).join(trip_cost_sixtieths(t), "trip_id", "full")
    joined = trips.select("trip_id", *by).join(per_trip, "trip_id", "left")
    out = joined.groupBy(*by).agg(
        F.count("trip_id").alias("trips"),
        F.coalesce(F.sum("ticket_rows"), F.lit(0)).cast("long").alias("support_contacts"),
        F.coalesce(F.sum("cost60"), F.lit(0)).alias("cost60"),
    )
    return out.select(
        *by,
        "trips",
        "support_contacts",
        ratio_double(F.col("support_contacts"), F.col("trips"), factor=1000).alias("contacts_per_1000_trips"),
        dollars_from_sixtieths(F.col("cost60")).alias("total_support_cost"),
        dollars_from_sixtieths(F.col("cost60"), per=F.col("trips"), factor=1000).alias(
            "support_cost_per_1000_trips"
        ),
        "cost60",
    )


def _with_month(t: Tables) -> DataFrame:
    return t.trips.withColumn("month", F.date_format("requested_at", "yyyy-MM"))


def monthly_support_trend(t: Tables) -> DataFrame:
    """Per request month and ride type: trips, contacts, cost and their per-1,000 rates."""
    return (
        trip_group_kpis(_with_month(t), t, ["month", "ride_type"])
        .drop("cost60")
        .orderBy(F.asc_nulls_last("ride_type"), "month")
    )


def monthly_unit_performance(t: Tables) -> DataFrame:
    """Per request month and ride type: mean resolution time and refunds per trip.

    Tickets reach a trip through their own trip id, in whichever month they
    were opened; refunds through their ticket.  Means are unrounded.
    """
    tickets = t.support_tickets.where(F.col("trip_id").isNotNull())
    us = valid_micros(F.col("opened_at"), F.col("resolved_at"))
    resolved = tickets.groupBy("trip_id").agg(F.count(us).alias("resolved"), F.sum(us).alias("us"))
    refunds = adjustment_totals(dedup_adjustments(t.financial_adjustments)).select("ticket_id", "refund_amount")
    refunded = (
        tickets.select("ticket_id", "trip_id").distinct().join(refunds, "ticket_id")
        .groupBy("trip_id").agg(F.sum("refund_amount").alias("refund"))
    )
    trips = t.trips.select("trip_id", F.trunc(F.col("requested_at").cast("date"), "month").alias("request_month"), "ride_type")
    joined = trips.join(resolved, "trip_id", "left").join(refunded, "trip_id", "left")
    refund = F.coalesce(F.sum("refund"), F.lit(0)).cast("decimal(20,2)")
    return joined.groupBy("request_month", "ride_type").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.coalesce(F.sum("resolved"), F.lit(0)).cast("long").alias("resolved_tickets"),
        minutes(F.try_divide(F.sum("us"), F.sum("resolved"))).alias("avg_resolution_minutes"),
        refund.alias("total_refund_cost"),
        (refund.cast("double") / F.count(F.lit(1))).alias("refund_cost_per_trip"),
    )


def cost_growth_decomposition(t: Tables) -> DataFrame:
    """Month-over-month change in support cost split into a volume and a rate part.

    With C = trips × c (c = cost per trip): ΔC = Δtrips × c_prev (volume)
    + trips × Δc (rate), an exact split.  Months after one without trips are left out.  The window runs over the monthly
    rows of a ride type, a few per year.
    """
    monthly = trip_group_kpis(_with_month(t), t, ["month", "ride_type"]).where(
        F.col("month").isNotNull()
    )
    cost = F.col("cost60") / F.lit(60)
    per_trip = cost / F.col("trips")
    w = Window.partitionBy("ride_type").orderBy("month")
    steps = monthly.select(
        "ride_type",
        "month",
        "trips",
        cost.cast("double").alias("cost"),
        per_trip.cast("double").alias("cost_per_trip"),
    ).withColumns(
        {
            "prev_month": F.lag("month").over(w),
            "prev_trips": F.lag("trips").over(w),
            "prev_cost": F.lag("cost").over(w),
            "prev_cost_per_trip": F.lag("cost_per_trip").over(w),
        }
    )
    month_before = F.date_format(F.add_months(F.to_date("month", "yyyy-MM"), -1), "yyyy-MM")
    return steps.where(F.col("prev_month") == month_before).select(
        "ride_type",
        "month",
        "trips",
        F.col("prev_trips").alias("previous_trips"),
        F.round("cost", 2).alias("support_cost"),
        F.round("prev_cost", 2).alias("previous_support_cost"),
        F.round(F.col("cost") - F.col("prev_cost"), 2).alias("cost_change"),
        F.round((F.col("trips") - F.col("prev_trips")) * F.col("prev_cost_per_trip"), 2).alias("volume_effect"),
        F.round(F.col("trips") * (F.col("cost_per_trip") - F.col("prev_cost_per_trip")), 2).alias("rate_effect"),
    ).orderBy(F.asc_nulls_last("ride_type"), "month")


def segment_kpis(t: Tables, by=("customer_segment",)) -> DataFrame:
    """Contacts and cost per 1,000 trips per rider attribute (segment, home city).

    Trips are joined to their rider first; trips of unknown riders form the
    null group.
    """
    by = group_columns(by)
    riders = t.riders.select("rider_id", *by)
    trips = left_join_nullable_key(t.trips.select("trip_id", "rider_id"), riders, "rider_id")
    return trip_group_kpis(trips, t, by).drop("cost60")


monthly_support_trend_job = job(monthly_support_trend)
monthly_unit_performance_job = job(monthly_unit_performance)
cost_growth_decomposition_job = job(cost_growth_decomposition)
segment_kpis_job = job(segment_kpis)


def workflow_launch_comparison(t: Tables) -> DataFrame:
    """Support KPIs of eligible first AV tickets before and after the workflow launch.

    Eligible tickets: no parent, an issue eligible for the guided workflow, a
    trip of ride type AV.  Per period ('before_launch', 'after_launch' by
    ``opened_at``): tickets, escalation %, 7-day repeat %, mean resolution
    minutes (non-negative durations), CSAT % over valid responses and mean
    support cost per ticket (labor + all adjustments).  This sets the
    roll-out next to the randomised comparison.
    """
    facts = ticket_facts(t, events=True, labor=True, adjustments=True, repeats=True).where(
        F.col("trip_matched")
        & (F.col("ride_type") == "AV")
        & F.col("parent_ticket_id").isNull()
        & F.col("issue_type").isin(*ELIGIBLE_ISSUES)
    )
    responses = (
        t.customer_feedback.where(valid_score(F.col("csat_score")).isNotNull())
        .groupBy("ticket_id")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.count_if(satisfied(F.col("csat_score")) == 1).alias("satisfied"),
        )
    )
    period = F.when(
        F.col("opened_at") < F.lit(EXPERIMENT_LAUNCH).cast("timestamp_ntz"), "before_launch"
    ).otherwise("after_launch")
    rows = facts.join(responses, "ticket_id", "left").withColumn("period", period)
    out = rows.groupBy("period").agg(
        F.count(F.lit(1)).alias("tickets"),
        pct(F.sum("was_escalated"), F.count(F.lit(1))).alias("escalation_rate_pct"),
        pct(F.sum("had_repeat_window"), F.count(F.lit(1))).alias("repeat_contact_rate_pct"),
        ratio_double(
            F.sum(F.col("resolution_us").cast("decimal(38,0)")),
            F.count("resolution_us") * F.lit(MICROS_PER_MINUTE),
        ).alias("avg_resolution_minutes"),
        pct(F.sum("satisfied"), F.sum("responses")).alias("csat_pct"),
        dollars_from_sixtieths(F.sum(cost_sixtieths()), per=F.count(F.lit(1))).alias("avg_support_cost"),
    )
    return out.orderBy(F.desc("period"))


workflow_launch_comparison_job = job(workflow_launch_comparison)
