"""The one-row headline scorecard of support and cost KPIs.

All ticket-level measures come from a single pass over the ticket facts;
trips, survey responses and refunds each add one one-row aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.durations import MICROS_PER_MINUTE
from ..functions.rounding import pct, ratio_double
from ..operators.facts import cost_sixtieths, ticket_facts
from .base import Tables, job
from .cost_kpis import refund_totals
from .support_kpis import RESOLVED, csat


def support_kpi_scorecard(t: Tables) -> DataFrame:
    facts = ticket_facts(t, events=True, labor=True, adjustments=True, repeats=True)
    first = F.col("parent_ticket_id").isNull()
    timed = F.col("resolution_us").isNotNull()
    resolved = F.col("status") == RESOLVED
    matched = F.col("trip_matched")
    per_ticket = facts.agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(matched).alias("contacts"),
        F.count_if(first & timed).alias("repeat_pop"),
        F.count_if(first & timed & (F.col("had_repeat_window") == 1)).alias("repeats"),
        F.count_if(F.col("was_escalated") == 1).alias("escalated"),
        F.sum(F.when(resolved, F.col("resolution_us")).cast("decimal(38,0)")).alias("res_us"),
        F.count_if(resolved & timed).alias("res_n"),
        F.count_if(first & timed & resolved).alias("fcr_pop"),
        F.count_if(
            first & timed & resolved & (F.col("was_escalated") == 0) & (F.col("had_repeat_window") == 0)
        ).alias("fcr"),
        F.coalesce(F.sum(F.when(matched, cost_sixtieths())), F.lit(0)).alias("cost60"),
    )
    trips = t.trips.agg(F.count("trip_id").alias("trips"))
    survey = csat(t).select("csat_pct")
    refunds = refund_totals(t)
    row = per_ticket.crossJoin(trips).crossJoin(survey).crossJoin(refunds)
    return row.select(
        ratio_double(F.col("contacts"), F.col("trips"), factor=1000).alias("contact_rate_per_1000_trips"),
        pct(F.col("repeats"), F.col("repeat_pop")).alias("repeat_contact_rate_pct"),
        pct(F.col("escalated"), F.col("tickets")).alias("escalation_rate_pct"),
        ratio_double(F.col("res_us"), F.col("res_n") * F.lit(MICROS_PER_MINUTE)).alias(
            "avg_resolution_minutes"
        ),
        "csat_pct",
        pct(F.col("fcr"), F.col("fcr_pop")).alias("first_contact_resolution_pct"),
        ratio_double(
            F.col("cost60"), F.col("trips") * F.lit(60), factor=1000, num_scale=4
        ).alias("cost_per_1000_trips"),
        ratio_double(F.col("total_refund"), F.col("tickets"), num_scale=2).alias(
            "refund_cost_per_ticket"
        ),
    )


support_kpi_scorecard_job = job(support_kpi_scorecard)
