"""Streaming and incremental jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.catalog import publish_table
from ..sources.tables import new_work_dir
from .event_summary import read_event_summary, start_event_summary


def streaming_ticket_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the event-log stream over ``data_dir``'s events until caught up; publish the summary.

    The output and checkpoint folders are new for each run; a long-running
    deployment passes fixed folders to :func:`start_event_summary` instead,
    so restarts resume from the checkpoint.
    """
    work = new_work_dir(spark, "event-stream")
    source = f"{data_dir.rstrip('/')}/support_event[s].parquet"
    query = start_event_summary(spark, source, f"{work}/summary", f"{work}/checkpoint")
    query.awaitTermination()
    return publish_table(read_event_summary(spark, f"{work}/summary"), "ticket_event_stream_summary")
