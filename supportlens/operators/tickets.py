"""Ticket-level flags: repeat contacts and resolution time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.durations import minutes, valid_micros

REPEAT_WINDOW_DAYS = 7


def within_repeat_window(child: tuple[Column, ...], parent: tuple[Column, ...], days: int = REPEAT_WINDOW_DAYS) -> Column:
    """Whether a child (rider, issue, opened_at) follows its parent (rider, issue, resolved_at) within ``days``."""
    (rider, issue, opened), (p_rider, p_issue, resolved) = child, parent
    return (rider == p_rider) & (issue == p_issue) & (opened >= resolved) & (opened <= resolved + F.make_dt_interval(F.lit(days)))


def repeat_contact_flags(tickets: DataFrame, days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """Per ticket that has at least one child: window and linked repeat flags.

    A child names the ticket in ``parent_ticket_id``.  ``had_repeat_window``
    needs a child of the same rider (both non-null) and issue, opened within
    [resolved_at, resolved_at + days], both ends inclusive.
    ``had_repeat_linked`` needs any child.  Tickets without children are
    absent; callers left-join and default to 0.  Only children (non-null
    parent) enter the join, so the mass of first contacts never shuffles
    through one null key.
    """
    children = tickets.where(F.col("parent_ticket_id").isNotNull()).select(
        F.col("parent_ticket_id").alias("p_id"),
        F.col("rider_id").alias("c_rider"),
        F.col("issue_type").alias("c_issue"),
        F.col("opened_at").alias("c_opened"),
    )
    parents = tickets.select(
        F.col("ticket_id").alias("p_id"),
        F.col("rider_id").alias("p_rider"),
        F.col("issue_type").alias("p_issue"),
        F.col("resolved_at").alias("p_resolved"),
    ).where(F.col("p_id").isNotNull())
    pairs = children.join(parents, "p_id", "inner")
    child, parent = (tuple(F.col(f"{x}_{c}") for c in columns) for x, columns in (("c", ["rider", "issue", "opened"]), ("p", ["rider", "issue", "resolved"])))
    in_window = within_repeat_window(child, parent, days)
    return pairs.groupBy(F.col("p_id").alias("ticket_id")).agg(
        F.max(F.when(in_window, 1).otherwise(0)).alias("had_repeat_window"),
        F.lit(1).alias("had_repeat_linked"),
    )


def with_repeat_flags(
    rows: DataFrame, days: int = REPEAT_WINDOW_DAYS, tickets: DataFrame | None = None
) -> DataFrame:
    """``rows`` (keyed by ticket_id) with both repeat flags, 0 when the ticket has no child.

    Children are looked up in ``tickets`` (default: ``rows`` themselves).
    """
    flags = repeat_contact_flags(rows if tickets is None else tickets, days)
    return rows.join(flags, "ticket_id", "left").fillna(
        0, subset=["had_repeat_window", "had_repeat_linked"]
    )


def resolution_minutes(tickets: DataFrame) -> DataFrame:
    """Per ticket: fractional minutes from open to resolve; null if unknown or negative."""
    us = valid_micros(F.col("opened_at"), F.col("resolved_at"))
    return tickets.select("ticket_id", minutes(us).alias("resolution_minutes"))
