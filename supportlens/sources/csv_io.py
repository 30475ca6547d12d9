"""CSV interchange of the support tables.

Export writes one folder of headered CSV files per table: nulls as empty
fields, timestamps with six fractional digits, decimals as stored, and
leading or trailing spaces kept (they are part of a value).  Ingest reads
such folders back under the declared schemas, binding columns by position;
timestamps are read as text and parsed, so a value that does not parse
becomes null instead of failing the load.  Nothing is dropped or
de-duplicated on the way in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from .schemas import TABLE_NAMES, schema_of

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_WRITE_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escapeQuotes": "true",
}
_READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "mode": "PERMISSIVE",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_table(df: DataFrame, path: str) -> int:
    """Write ``df`` as a headered CSV folder at ``path``; returns the rows written.

    The row count is observed during the write itself, not by a second scan.
    """
    seen = Observation("csv_rows")
    counted = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("errorifexists").options(**_WRITE_OPTIONS).csv(path)
    return int(seen.get["rows"])


def _text_schema(table: str) -> StructType:
    """The declared schema with timestamps read as text (parsed afterwards)."""
    return StructType(
        [
            StructField(f.name, StringType() if isinstance(f.dataType, TimestampNTZType) else f.dataType, True)
            for f in schema_of(table).fields
        ]
    )


def parse_timestamps(df: DataFrame, columns: list[str]) -> DataFrame:
    """Parse text columns of mixed fractional precision as zone-less timestamps.

    Up to six fractional digits are kept; text that does not parse becomes null.
    """
    return df.withColumns({c: F.col(c).try_cast("timestamp_ntz") for c in columns})


def read_csv_table(spark: SparkSession, path: str, table: str, *, line_breaks: bool = False) -> DataFrame:
    """Read a headered CSV folder under ``table``'s declared schema, by position.

    Large files are read by several tasks.  Set ``line_breaks`` if quoted values
    hold line breaks; then each file is one task.
    """
    raw = spark.read.options(**_READ_OPTIONS, multiLine=line_breaks).schema(_text_schema(table)).csv(path)
    declared = schema_of(table)
    stamps = [f.name for f in declared.fields if isinstance(f.dataType, TimestampNTZType)]
    return parse_timestamps(raw, stamps).select(*declared.fieldNames())


def _report(spark: SparkSession, counts: dict[str, int], column: str) -> DataFrame:
    return spark.createDataFrame(
        [(name, counts[name]) for name in counts], f"table_name string, {column} long"
    )


def export_tables(frames: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Write each table to ``<out_root>/<table>/`` as CSV; report rows written per table."""
    counts = {name: write_csv_table(df, f"{out_root}/{name}") for name, df in frames.items()}
    spark = next(iter(frames.values())).sparkSession
    return _report(spark, counts, "rows_written")


def ingest_tables(
    spark: SparkSession, csv_root: str, out_root: str, tables=TABLE_NAMES, *, line_breaks: bool = False
) -> DataFrame:
    """Load ``<csv_root>/<table>/`` CSV folders and write typed parquet tables.

    Writes ``<out_root>/<table>.parquet`` for each table and reports the data
    rows read (header excluded), observed while writing.  ``line_breaks`` as in
    :func:`read_csv_table`.
    """
    counts = {}
    for name in tables:
        df = read_csv_table(spark, f"{csv_root}/{name}", name, line_breaks=line_breaks)
        seen = Observation(f"ingest_{name}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(
            f"{out_root}/{name}.parquet"
        )
        counts[name] = int(seen.get["rows"])
    return _report(spark, counts, "row_count")
