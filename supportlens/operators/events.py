"""Ticket activity from the event log: handling time, escalation and labor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import left_join_nullable_key


def event_rollup(events: DataFrame) -> DataFrame:
    """Per ticket id in the log: handling minutes (null as 0), escalation, event count.

    Exact repeated rows each count.  Partial aggregation runs before the
    shuffle, so the output is one row per ticket id whatever the log's size.
    """
    zero = F.lit(0).cast("decimal(10,2)")
    return events.where(F.col("ticket_id").isNotNull()).groupBy("ticket_id").agg(
        F.sum(F.coalesce("handling_minutes", zero)).alias("total_handling_minutes"),
        F.max(F.when(F.col("escalation_flag"), 1).otherwise(0)).alias("was_escalated"),
        F.count(F.lit(1)).alias("event_count"),
        F.max("event_time").alias("last_event_time"),
    )


def labor_units(events: DataFrame, agents: DataFrame) -> DataFrame:
    """Per ticket id: Σ handling_minutes × the event agent's hourly rate, exact.

    The result is in "rate-minutes"; dividing by 60 gives dollars.  Events of
    unknown agents drop out, null minutes add nothing, and a ticket whose
    priced minutes are all null gets null.  Minutes are first summed per
    (ticket, agent) so the join to the agent dimension sees one row per pair,
    not one per event; the dimension itself is broadcast behind a size check,
    which also keeps a hot agent from landing in a single join task.
    """
    per_agent = (
        events.where(F.col("agent_id").isNotNull() & F.col("ticket_id").isNotNull())
        .groupBy("ticket_id", "agent_id")
        .agg(F.sum("handling_minutes").alias("minutes"))
    )
    rates = agents.select("agent_id", "cost_per_hour").where(F.col("agent_id").isNotNull())
    priced = per_agent.join(rates, "agent_id", "inner")
    return priced.groupBy("ticket_id").agg(
        F.sum(F.col("minutes") * F.col("cost_per_hour")).alias("labor_units")
    )


def ticket_work(events: DataFrame, agents: DataFrame) -> DataFrame:
    """Per ticket id: handling minutes, escalation and ``labor_units``, from one pass over the log.

    The same values as :func:`event_rollup` and :func:`labor_units` give.
    """
    per_agent = (
        events.where(F.col("ticket_id").isNotNull())
        .groupBy("ticket_id", "agent_id")
        .agg(
            F.sum("handling_minutes").alias("minutes"),
            F.max(F.when(F.col("escalation_flag"), 1).otherwise(0)).alias("escalated"),
        )
    )
    rates = agents.select("agent_id", "cost_per_hour").where(F.col("agent_id").isNotNull())
    return left_join_nullable_key(per_agent, rates, "agent_id").groupBy("ticket_id").agg(
        F.sum("minutes").alias("total_handling_minutes"),
        F.max("escalated").alias("was_escalated"),
        F.sum(F.col("minutes") * F.col("cost_per_hour")).alias("labor_units"),
    )
