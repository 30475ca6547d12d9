"""Streaming event summary and incremental ticket-mart refresh."""

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from supportlens.plans import blocks
from supportlens.sources import load_tables
from supportlens.streaming.event_summary import read_event_summary, running_summary, start_event_summary
from supportlens.streaming.jobs import streaming_ticket_event_summary


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_summary_equals_batch_summary(spark, sf001):
    got = streaming_ticket_event_summary(spark, sf001)
    want = running_summary(load_tables(spark, sf001).support_events)
    assert same(got, want)


def test_stream_restart_neither_loses_nor_double_counts(spark, sf0001):
    events = load_tables(spark, sf0001).support_events
    root = tempfile.mkdtemp(prefix="stream-")
    src, out, ck = f"{root}/events", f"{root}/summary", f"{root}/checkpoint"
    # The log arrives in three files; the newest rows come first, so later files are late.
    ordered = events.withColumn("part", F.ntile(3).over(Window.orderBy(F.desc("event_time"), "event_id")))
    for p in (1, 2):
        ordered.where(F.col("part") == p).drop("part").coalesce(1).write.mode("append").parquet(src)
    start_event_summary(spark, src, out, ck, files_per_batch=1).awaitTermination()
    ordered.where(F.col("part") == 3).drop("part").coalesce(1).write.mode("append").parquet(src)
    start_event_summary(spark, src, out, ck, files_per_batch=1).awaitTermination()
    assert same(read_event_summary(spark, out), running_summary(events))


def dated(t):
    cols = {
        "support_tickets": "opened_at", "support_events": "event_time",
        "financial_adjustments": "created_at", "customer_feedback": "submitted_at",
    }
    return {
        name: t.table(name).withColumn("batch_id", F.coalesce(F.date_format(col, "yyyy-MM-dd"), F.lit("undated")))
        for name, col in cols.items()
    }


def test_event_activity_counts_unknown_tickets_too(spark, sf0001):
    t = load_tables(spark, sf0001)
    ids = {r[0] for r in blocks.event_activity(t).select("ticket_id").collect()}
    assert ids == {r[0] for r in t.support_events.where("ticket_id IS NOT NULL").select("ticket_id").distinct().collect()}
