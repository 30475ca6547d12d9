"""Reconciling refunds and credits with the tickets and trips that they name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.adjustments import ADJUSTMENT_COLUMNS, dedup_adjustments
from ..operators.joins import left_join_nullable_key
from ..sources.catalog import publish_table
from ..sources.tables import stored
from .base import Tables, job


def reconciled_adjustments(t: Tables) -> DataFrame:
    """Each distinct adjustment with its ``status`` and how many equal rows have it (``copies``).

    The status is the first that applies: 'repeated' (de-duplication drops the
    row), 'unknown_ticket', 'unknown_trip' (or no trip), 'trip_mismatch' (the
    ticket names another trip or none), 'matched'.
    """
    # Equal rows are counted, not told apart: one of them may be the kept row.
    counted = t.financial_adjustments.groupBy(*ADJUSTMENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    kept = dedup_adjustments(t.financial_adjustments.select(*ADJUSTMENT_COLUMNS)).withColumn("copies", F.lit(-1).cast("long"))
    repeated = (
        counted.unionByName(kept).groupBy(*ADJUSTMENT_COLUMNS).agg(F.sum("copies").alias("copies"))
        .where("copies > 0").withColumn("status", F.lit("repeated"))
    )
    tickets = t.support_tickets.select("ticket_id", F.col("trip_id").alias("ticket_trip"), F.lit(True).alias("has_ticket"))
    trips = t.trips.select("trip_id", F.lit(True).alias("has_trip"))
    looked_up = left_join_nullable_key(kept.join(tickets, "ticket_id", "left"), trips, "trip_id")
    status = (
        F.when(F.col("has_ticket").isNull(), "unknown_ticket")
        .when(F.col("has_trip").isNull(), "unknown_trip")
        .when(~F.col("ticket_trip").eqNullSafe(F.col("trip_id")), "trip_mismatch")
        .otherwise("matched")
    )
    first = looked_up.select(*ADJUSTMENT_COLUMNS, F.lit(1).cast("long").alias("copies"), status.alias("status"))
    return repeated.unionByName(first)


def adjustment_reconciliation(t: Tables, name: str = "unmatched_adjustments") -> DataFrame:
    """Rows and money per status, type and currency; the rows that don't match go to table ``name``."""
    rows = stored(reconciled_adjustments(t), "reconciled-adjustments")
    publish_table(rows.where("status <> 'matched'"), name)
    amount = F.coalesce("amount", F.lit(0)).cast("decimal(10,2)") * F.col("copies")
    return rows.groupBy("status", "adjustment_type", "currency").agg(
        F.sum("copies").alias("adjustment_rows"), F.sum(amount).cast("decimal(20,2)").alias("total_amount")
    )


adjustment_reconciliation_job = job(adjustment_reconciliation)
