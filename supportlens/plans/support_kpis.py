"""Support KPIs: contact, repeat-contact, escalation, resolution, satisfaction.

Rates are rounded to 2 dp half away from zero from exact counts; a zero
denominator gives null.  ``by`` lists grouping columns; null forms its own
group, and values compare exactly (case and spaces included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.durations import MICROS_PER_MINUTE
from ..functions.rounding import pct, ratio_double
from ..operators.facts import ticket_facts
from ..operators.feedback import satisfied, valid_score
from ..operators.tickets import repeat_contact_flags
from .base import Tables, group_columns, job

RESOLVED = "resolved"


def mean_minutes(us_col: str = "resolution_us"):
    """Mean of a microsecond column in minutes, rounded to 2 dp, exactly."""
    total = F.sum(F.col(us_col).cast("decimal(38,0)"))
    return ratio_double(total, F.count(us_col) * F.lit(MICROS_PER_MINUTE))


def tickets_per_trip(t: Tables) -> DataFrame:
    """Ticket rows per non-null trip id (pre-aggregated before meeting trips)."""
    return (
        t.support_tickets.where(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(F.count(F.lit(1)).alias("ticket_rows"))
    )


def distinct_trips(trips: DataFrame, by) -> DataFrame:
    """Each trip id once, with its ``by`` columns; of differing copies the smallest values."""
    columns = F.min(F.struct(F.lit(0).alias("_"), *by)).alias("of")
    return trips.groupBy("trip_id").agg(columns).select("trip_id", *(F.col(f"of.{c}").alias(c) for c in by))


def contact_rate(t: Tables, by=()) -> DataFrame:
    """Tickets matched to a trip per 1,000 trips, over all trips of each group.

    Trips without tickets stay in the denominator, and copies of a trip count once; tickets with a null or
    unknown trip id are not contacts.
    """
    by = group_columns(by)
    trips = distinct_trips(t.trips, by).join(tickets_per_trip(t), "trip_id", "left")
    out = trips.groupBy(*by).agg(
        F.coalesce(F.sum("ticket_rows"), F.lit(0)).cast("long").alias("support_contacts"),
        F.count("trip_id").alias("trips"),
    )
    return out.select(
        *by,
        "support_contacts",
        "trips",
        ratio_double(F.col("support_contacts"), F.col("trips"), factor=1000).alias(
            "contacts_per_1000_trips"
        ),
    )


def contact_rate_by_ride_type(t: Tables) -> DataFrame:
    return contact_rate(t, by=["ride_type"]).orderBy(
        F.desc_nulls_last("contacts_per_1000_trips"), F.asc_nulls_last("ride_type")
    )


def repeat_contact_rate(t: Tables, days: int = 7) -> DataFrame:
    """Share of first tickets (no parent, valid duration) with a same-rider, same-issue
    repeat opened within ``days`` of resolution."""
    tickets = t.support_tickets
    flags = repeat_contact_flags(tickets, days).select("ticket_id", "had_repeat_window")
    population = tickets.where(
        F.col("parent_ticket_id").isNull() & (F.col("resolved_at") >= F.col("opened_at"))
    ).select("ticket_id")
    joined = population.join(flags, "ticket_id", "left")
    out = joined.agg(
        F.count(F.lit(1)).alias("eligible_primary_tickets"),
        F.count_if(F.col("had_repeat_window") == 1).alias("tickets_with_repeat_contacts"),
    )
    return out.select(
        "*",
        pct(F.col("tickets_with_repeat_contacts"), F.col("eligible_primary_tickets")).alias(
            "repeat_contact_rate_pct"
        ),
    )


def escalation_rate(t: Tables) -> DataFrame:
    """Share of all tickets with at least one escalation-flagged event."""
    facts = ticket_facts(t, trips=False, events=True)
    out = facts.agg(
        F.count(F.lit(1)).alias("support_tickets"),
        F.sum("was_escalated").cast("long").alias("escalated_tickets"),
    ).withColumn("escalated_tickets", F.coalesce("escalated_tickets", F.lit(0).cast("long")))
    return out.select(
        "*", pct(F.col("escalated_tickets"), F.col("support_tickets")).alias("escalation_pct_rate")
    )


def resolution_time(t: Tables, by=("issue_type",)) -> DataFrame:
    """Resolved tickets (status 'resolved', non-negative duration) and mean minutes."""
    by = group_columns(by)
    facts = ticket_facts(t, trips=any(c in by for c in ("city", "ride_type")))
    resolved = facts.where((F.col("status") == RESOLVED) & F.col("resolution_us").isNotNull())
    return resolved.groupBy(*by).agg(
        F.count(F.lit(1)).alias("resolved_tickets"),
        mean_minutes().alias("avg_resolution_minutes"),
    )


def resolution_time_by_issue(t: Tables) -> DataFrame:
    return resolution_time(t, by=["issue_type"]).orderBy(
        F.desc_nulls_last("avg_resolution_minutes"), F.asc_nulls_last("issue_type")
    )


def csat(t: Tables, by=()) -> DataFrame:
    """Valid responses (score 1..5), satisfied ones (4-5) and their percent.

    Reads only the survey table: responses of unknown tickets and repeated
    rows count.
    """
    by = group_columns(by)
    fb = t.customer_feedback
    out = fb.where(valid_score(F.col("csat_score")).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("valid_survey_responses"),
        F.count_if(satisfied(F.col("csat_score")) == 1).alias("satisfied_responses"),
    )
    return out.select(
        "*", pct(F.col("satisfied_responses"), F.col("valid_survey_responses")).alias("csat_pct")
    )


def csat_overall(t: Tables) -> DataFrame:
    return csat(t)


def csat_by_issue(t: Tables) -> DataFrame:
    """Satisfaction of valid responses per the responded ticket's issue type, worst first."""
    per_ticket = (
        t.customer_feedback.where(valid_score(F.col("csat_score")).isNotNull())
        .groupBy("ticket_id")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.count_if(satisfied(F.col("csat_score")) == 1).alias("satisfied"),
        )
    )
    joined = per_ticket.join(t.support_tickets.select("ticket_id", "issue_type"), "ticket_id")
    out = joined.groupBy("issue_type").agg(
        F.sum("responses").cast("long").alias("survey_responses"),
        F.sum("satisfied").cast("long").alias("satisfied"),
    )
    return out.select(
        "issue_type",
        "survey_responses",
        pct(F.col("satisfied"), F.col("survey_responses")).alias("csat_pct"),
    ).orderBy(F.asc_nulls_last("csat_pct"), F.asc_nulls_last("issue_type"))


def difficulty_measures(allow_zero_duration: bool = True) -> list:
    """Escalation %, linked-repeat % over parentless tickets, mean resolution minutes."""
    first = F.col("parent_ticket_id").isNull()
    us = F.col("resolution_us")
    timed = us if allow_zero_duration else F.when(us > 0, us)
    return [
        pct(F.sum("was_escalated"), F.count(F.lit(1))).alias("escalation_rate_pct"),
        pct(
            F.count_if(first & (F.col("had_repeat_linked") == 1)), F.count_if(first)
        ).alias("repeat_contact_rate_pct"),
        ratio_double(
            F.sum(timed.cast("decimal(38,0)")), F.count(timed) * F.lit(MICROS_PER_MINUTE)
        ).alias("avg_resolution_minutes"),
    ]


def difficulty(t: Tables, by, allow_zero_duration: bool = True, where=None) -> DataFrame:
    """Per group of tickets matched to a trip: volume, escalation, linked repeats, resolution."""
    by = group_columns(by)
    facts = ticket_facts(t, events=True, repeats=True).where(F.col("trip_matched"))
    if where is not None:
        facts = facts.where(where)
    return facts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("support_tickets"), *difficulty_measures(allow_zero_duration)
    )


def performance_by_ride_type(t: Tables) -> DataFrame:
    return difficulty(t, ["ride_type"]).orderBy(F.asc_nulls_last("ride_type"))


def first_contact_resolution(t: Tables, days: int = 7) -> DataFrame:
    """Resolved first tickets with no escalation and no 7-day repeat contact."""
    facts = ticket_facts(t, trips=False, events=True, repeats=True)
    population = facts.where(
        F.col("parent_ticket_id").isNull()
        & F.col("resolution_us").isNotNull()
        & (F.col("status") == RESOLVED)
    )
    out = population.agg(
        F.count(F.lit(1)).alias("resolved_primary_tickets"),
        F.count_if((F.col("was_escalated") == 0) & (F.col("had_repeat_window") == 0)).alias(
            "first_contact_resolved"
        ),
    )
    return out.select(
        "*",
        pct(F.col("first_contact_resolved"), F.col("resolved_primary_tickets")).alias(
            "first_contact_resolution_pct"
        ),
    )


contact_rate_job = job(contact_rate)
contact_rate_by_ride_type_job = job(contact_rate_by_ride_type)
repeat_contact_rate_job = job(repeat_contact_rate)
escalation_rate_job = job(escalation_rate)
resolution_time_by_issue_job = job(resolution_time_by_issue)
csat_overall_job = job(csat_overall)
csat_by_issue_job = job(csat_by_issue)
performance_by_ride_type_job = job(performance_by_ride_type)
first_contact_resolution_job = job(first_contact_resolution)
