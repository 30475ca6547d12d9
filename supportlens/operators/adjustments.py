"""Refunds and credits: de-duplication and per-ticket totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADJUSTMENT_COLUMNS = [
    "adjustment_id", "ticket_id", "trip_id", "adjustment_type",
    "amount", "reason", "created_at", "currency",
]
# Tie-break order after created_at when one adjustment id has several rows.
_TIE_BREAK = ["ticket_id", "trip_id", "adjustment_type", "amount", "reason", "currency"]

REFUND = "refund"
APPEASEMENT_CREDIT = "appeasement_credit"


def dedup_adjustments(adjustments: DataFrame, key: str = "adjustment_id") -> DataFrame:
    """One row per adjustment id: the earliest created, ties broken by the other columns.

    Nulls sort last in every ordering column; all rows with a null id form one
    group.  This is a ``min`` over an ordering struct, which Spark aggregates
    partially before the shuffle, so a hot id (or a mass of null ids) is
    reduced map-side rather than collected into one task as a window would.
    """
    order: list[Column] = []
    for name in ["created_at", *_TIE_BREAK]:
        order += [F.col(name).isNull().alias(f"{name}__null"), F.col(name).alias(name)]
    payload = [c for c in adjustments.columns if c != key and c not in ["created_at", *_TIE_BREAK]]
    winner = F.min(F.struct(*order, *[F.col(c) for c in payload])).alias("w")
    return adjustments.groupBy(key).agg(winner).select(
        key, *[F.col(f"w.{c}").alias(c) for c in adjustments.columns if c != key]
    ).select(*adjustments.columns)


def adjustment_totals(deduped: DataFrame) -> DataFrame:
    """Per ticket id: refund, appeasement-credit and all-type sums (exact, unrounded).

    ``refund_amount`` and ``appeasement_amount`` treat other types and null
    amounts as 0; ``all_types_amount`` is the plain sum (null if all null).
    """
    amount = F.col("amount")
    typ = F.col("adjustment_type")
    zero = F.lit(0).cast("decimal(10,2)")
    return deduped.groupBy("ticket_id").agg(
        F.sum(F.when(typ == REFUND, F.coalesce(amount, zero)).otherwise(zero)).alias("refund_amount"),
        F.sum(F.when(typ == APPEASEMENT_CREDIT, F.coalesce(amount, zero)).otherwise(zero)).alias(
            "appeasement_amount"
        ),
        F.sum(amount).alias("all_types_amount"),
    )
