"""Per-ticket event summary maintained from the event log read as a stream.

The stream groups events by ticket id and keeps running aggregates in the
state store: event count, handling minutes (null as 0), escalation and the
latest event time.  No watermark is set, so late rows (older than rows
already seen) still count.  Each micro-batch writes only the tickets it
changed, to a folder named by its batch id; a replayed batch rewrites the
same folder, so the output never double-counts.  The checkpoint records
which input files each batch consumed, so a restart resumes where the last
committed batch ended.  Reading the summary keeps each ticket's row from the
latest batch.

For very many tickets, use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), set before the query
starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.schemas import schema_of

SUMMARY_COLUMNS = ["ticket_id", "event_count", "total_handling_minutes", "was_escalated", "last_event_time"]


def event_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The event log under ``source`` (a folder or glob of parquet files) as a stream."""
    reader = spark.readStream.schema(schema_of("support_events"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    base = source.rsplit("/", 1)[0] if any(ch in source for ch in "*?[") else None
    if base:
        reader = reader.option("basePath", base)
    return reader.parquet(source)


def running_summary(events: DataFrame) -> DataFrame:
    """The per-ticket aggregate (streaming or batch)."""
    zero = F.lit(0).cast("decimal(10,2)")
    return (
        events.where(F.col("ticket_id").isNotNull())
        .groupBy("ticket_id")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.sum(F.coalesce("handling_minutes", zero)).cast("decimal(20,2)").alias("total_handling_minutes"),
            F.max(F.when(F.col("escalation_flag"), 1).otherwise(0)).alias("was_escalated"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def start_event_summary(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    *,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the streaming summary; each batch's changed tickets go to ``output_dir/batch=<id>``."""

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        changed.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{output_dir}/batch={batch_id}"
        )

    summary = running_summary(event_stream(spark, source, files_per_batch))
    writer = (
        summary.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_event_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current summary: each ticket's row from the latest batch that changed it."""
    updates = spark.read.parquet(f"{output_dir}/batch=*")
    latest = updates.groupBy("ticket_id").agg(
        F.max_by(F.struct(*[c for c in SUMMARY_COLUMNS if c != "ticket_id"]), F.col("batch")).alias("s")
    )
    return latest.select("ticket_id", *[F.col(f"s.{c}").alias(c) for c in SUMMARY_COLUMNS[1:]])
