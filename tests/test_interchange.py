"""CSV export and ingest, and publishing marts as named tables."""

import tempfile

from pyspark.sql import functions as F

from supportlens.plans import interchange, marts
from supportlens.sources import TABLE_NAMES, load_tables
from supportlens.sources.csv_io import export_tables, ingest_tables, read_csv_table


def test_export_round_trip(spark, sf0001):
    t = load_tables(spark, sf0001)
    root = tempfile.mkdtemp(prefix="csv-export-") + "/out"
    report = {r["table_name"]: r["rows_written"] for r in export_tables({n: t.table(n) for n in TABLE_NAMES}, root).collect()}
    for name in TABLE_NAMES:
        original = t.table(name)
        back = read_csv_table(spark, f"{root}/{name}", name)
        assert report[name] == original.count()
        # Empty strings may come back as null; there are none in these tables.
        assert original.exceptAll(back).count() == 0, name
        assert back.exceptAll(original).count() == 0, name


def test_export_keeps_header_spaces_and_microseconds(spark, sf0001):
    t = load_tables(spark, sf0001)
    root = tempfile.mkdtemp(prefix="csv-export-") + "/out"
    export_tables({"trips": t.trips}, root)
    lines = spark.read.text(f"{root}/trips").collect()
    header = [r.value for r in lines if r.value.startswith("trip_id")]
    assert header and header[0].split(",") == t.trips.columns
    assert any(".000000" in r.value or "." in r.value.split(",")[4] for r in lines if not r.value.startswith("trip_id"))


def test_ingest_keeps_bad_rows_and_nulls_bad_timestamps(spark):
    root = tempfile.mkdtemp(prefix="csv-in-")
    # Made-up raw rows: a repeated key, an empty field and a timestamp that does not parse.
    text = [
        "agent_id,support_team,tenure_months,cost_per_hour,location,active_flag",
        "A1,Payments,3,20.50,x,true",
        "A1,Payments,3,20.50,x,true",
        "A2,,,31.00,y,false",
    ]
    feedback = [
        "feedback_id,ticket_id,rider_id,csat_score,submitted_at,feedback_category",
        "F1,K1,R1,5,2026-04-01 10:00:00.123456,positive",
        "F2,K2,R2,3,not a time,neutral",
        "F3,K3,R3,,2026-04-02 11:00:00.5,",
    ]
    spark.createDataFrame([(x,) for x in text], "value string").coalesce(1).write.text(f"{root}/csv/agents")
    spark.createDataFrame([(x,) for x in feedback], "value string").coalesce(1).write.text(f"{root}/csv/customer_feedback")
    report = ingest_tables(spark, f"{root}/csv", f"{root}/typed", ["agents", "customer_feedback"])
    counts = {r["table_name"]: r["row_count"] for r in report.collect()}
    assert counts == {"agents": 3, "customer_feedback": 3}
    fb = {r["feedback_id"]: r for r in spark.read.parquet(f"{root}/typed/customer_feedback.parquet").collect()}
    assert fb["F1"]["submitted_at"].microsecond == 123456
    assert fb["F2"]["submitted_at"] is None and fb["F2"]["csat_score"] == 3
    assert fb["F3"]["csat_score"] is None and fb["F3"]["submitted_at"].microsecond == 500000
    agents = spark.read.parquet(f"{root}/typed/agents.parquet")
    assert agents.where(F.col("support_team").isNull()).count() == 1


def test_publish_marts_laws_and_rerun(spark, sf0001):
    t = load_tables(spark, sf0001)
    first = {r["mart_name"]: r["row_count"] for r in interchange.publish_marts(t).collect()}
    tickets = t.support_tickets.count()
    extra = (
        t.customer_feedback.join(t.support_tickets.select("ticket_id"), "ticket_id", "left_semi")
        .groupBy("ticket_id").count().agg(F.sum(F.col("count") - 1)).first()[0]
    ) or 0
    assert first["mart_trip_support_performance"] == t.trips.count()
    assert first["mart_ticket_performance"] == tickets + extra
    assert first["mart_experiment_performance"] == marts.mart_experiment_performance(t).count()
    before = spark.table("mart_ticket_performance")
    snapshot = before.collect()
    interchange.publish_marts(t)
    after = spark.table("mart_ticket_performance")
    assert sorted(map(tuple, snapshot), key=repr) == sorted(map(tuple, after.collect()), key=repr)
    assert spark.table("mart_trip_support_performance").exceptAll(marts.mart_trip_support_performance(t)).count() == 0
