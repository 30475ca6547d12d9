"""Loading the support tables and locating the shared work folder."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .schemas import TABLE_NAMES, schema_of


@dataclass
class Tables:
    """The eight support tables as lazy DataFrames, read on first use.

    Tables are read from ``<root>/<name>.parquet`` (a file or a folder of
    parquet files) under their declared schema, so a job that needs only two
    tables scans only those two, and only the columns it projects.
    """

    spark: SparkSession
    root: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if name not in self._cache:
            if name not in TABLE_NAMES:
                raise KeyError(f"unknown table {name!r}")
            self._cache[name] = (
                self.spark.read.schema(schema_of(name)).parquet(f"{self.root}/{name}.parquet")
            )
        return self._cache[name]

    def stored_schema(self, name: str) -> StructType:
        """The columns and types of the table's files, which may differ from the declared ones."""
        if name in self.overrides:
            return self.overrides[name].schema
        return self.spark.read.parquet(f"{self.root}/{name}.parquet").schema

    def replace(self, **frames: DataFrame) -> "Tables":
        """A bundle with some tables swapped for other DataFrames."""
        return Tables(self.spark, self.root, {**self.overrides, **frames})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        return self.table(name)


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir.rstrip("/"))


def tables_from_frames(spark: SparkSession, frames: dict[str, DataFrame]) -> Tables:
    """A bundle over DataFrames already in hand (tests, staged batches)."""
    return Tables(spark, "", dict(frames))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written work tables.

    It is the folder named by ``spark.checkpoint.dir``.  Only a local session may
    leave that unset: it then uses a folder under its SQL warehouse, and
    registers it as the checkpoint folder too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    fallback = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_supportlens_work"
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then neither repeat the work behind ``df`` nor depend on the
    executors that did it.
    """
    spark = df.sparkSession
    folder = new_work_dir(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-reused folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/supportlens/{purpose}-{uuid.uuid4().hex[:12]}"
