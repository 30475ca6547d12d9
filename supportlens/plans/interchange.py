"""Export jobs: every table as CSV, and the marts as named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.catalog import publish_table
from ..sources.csv_io import export_tables
from ..sources.schemas import TABLE_NAMES
from ..sources.tables import new_work_dir
from .base import Tables, job
from .marts import attach_assignments, mart_ticket_performance, roll_up_to_trips

MART_NAMES = (
    "mart_ticket_performance",
    "mart_trip_support_performance",
    "mart_experiment_performance",
)


def write_csv_export(t: Tables, out_root: str | None = None) -> DataFrame:
    """Export the eight tables as CSV folders under ``out_root`` (a fresh folder by default)."""
    out_root = out_root or new_work_dir(t.spark, "csv-export")
    return export_tables({name: t.table(name) for name in TABLE_NAMES}, out_root)


def publish_marts(t: Tables) -> DataFrame:
    """Build the three marts and publish each as a replaceable named table.

    The ticket mart is built once and published first; the trip and
    experiment marts are then rolled up from the published table, so the
    event log and adjustments are read once for all three.
    """
    ticket = publish_table(mart_ticket_performance(t), "mart_ticket_performance")
    publish_table(roll_up_to_trips(t.trips, ticket), "mart_trip_support_performance")
    publish_table(attach_assignments(t.experiment_assignments, ticket), "mart_experiment_performance")
    spark = t.spark
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("mart_name"), "row_count"
        )
        for name in MART_NAMES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


write_csv_export_job = job(write_csv_export)
publish_marts_job = job(publish_marts)
