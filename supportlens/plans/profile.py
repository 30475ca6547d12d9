"""Table profiles: row counts, schemas, null counts and categorical value counts.

Each table is scanned once per profile: every column's statistic is one
expression in a single aggregate, and the wide result is unpivoted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ..functions.rounding import pct
from ..sources.schemas import TABLE_NAMES
from .base import Tables, job

# Categorical columns whose values are profiled, per table.
CATEGORICAL_COLUMNS = {
    "trips": ["city", "ride_type", "trip_status"],
    "support_tickets": ["issue_type", "channel", "priority", "status"],
    "support_events": ["event_type"],
    "financial_adjustments": ["adjustment_type", "currency"],
    "customer_feedback": ["csat_score", "feedback_category"],
    "experiment_assignments": ["experiment_name", "experiment_group"],
}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts(t: Tables, tables=TABLE_NAMES) -> DataFrame:
    """``(table_name, row_count)``: every row, repeats and null keys included."""
    return _union(
        [
            t.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(n).alias("table_name"), "row_count"
            )
            for n in tables
        ]
    )


def schema_profile(t: Tables, tables=TABLE_NAMES) -> DataFrame:
    """One row per (table, column) as stored: position, name, Spark type, row and column counts."""
    spark = t.spark
    stored = {n: t.stored_schema(n).fields for n in tables}
    layout = [(n, i + 1, f.name, f.dataType.simpleString(), len(fields)) for n, fields in stored.items() for i, f in enumerate(fields)]
    schema = StructType(
        [
            StructField("table_name", StringType()),
            StructField("column_position", IntegerType()),
            StructField("column_name", StringType()),
            StructField("data_type", StringType()),
            StructField("column_count", IntegerType()),
        ]
    )
    columns = spark.createDataFrame(layout, schema)
    counts = table_row_counts(t, tables)
    return columns.join(F.broadcast(counts), "table_name").select(
        "table_name", "column_position", "column_name", "data_type", "row_count", "column_count"
    )


def null_profile(t: Tables, tables=TABLE_NAMES, only_nonzero: bool = False) -> DataFrame:
    """Null count and percent of every column of every table (blank strings are not null).

    ``only_nonzero`` keeps just the columns that have nulls.
    """
    parts = []
    for n in tables:
        df = t.table(n)
        cols = df.columns
        wide = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
        )
        long = wide.unpivot("__rows", cols, "column_name", "null_count")
        parts.append(
            long.select(
                F.lit(n).alias("table_name"),
                "column_name",
                F.col("null_count").cast("long").alias("null_count"),
                pct(F.col("null_count"), F.col("__rows")).alias("null_pct"),
            )
        )
    out = _union(parts)
    return out.where(F.col("null_count") > 0) if only_nonzero else out


def value_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Rows per non-null value of each column, with the share of the column's non-null rows.

    The columns are stacked into (column, value) pairs and counted in one
    aggregate, so the table is scanned and shuffled once for all of them.
    """
    pairs = F.inline(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                for c in columns
            ]
        )
    )
    counts = (
        df.select(pairs)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("value_count"))
    )
    # The window runs over the aggregated values, not over table rows.
    total = F.sum("value_count").over(Window.partitionBy("column_name"))
    return counts.select(
        F.lit(table).alias("table_name"),
        "column_name",
        "value",
        "value_count",
        pct(F.col("value_count"), total).alias("value_pct"),
    )


def column_value_counts(t: Tables, columns=None) -> DataFrame:
    columns = columns or CATEGORICAL_COLUMNS
    return _union([value_counts(t.table(n), n, cols) for n, cols in columns.items()])


table_row_counts_job = job(table_row_counts)
schema_profile_job = job(schema_profile)
null_profile_job = job(null_profile)
column_value_counts_job = job(column_value_counts)
