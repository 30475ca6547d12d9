"""Reading corpus tables, storing intermediate results, and running Python on batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import stored

__all__ = ["kept", "map_batches", "read_table", "stored"]

#: What this process keeps between tasks, and the name of the function it keeps that for.
_kept: dict[Any, Any] = {}
_running = ""


def kept(key: Any, make: Callable[[], Any]) -> Any:
    """The object of this process for ``key``, such as words already tokenized; it is made on first use.

    Python workers outlive their tasks, so it goes when the process starts another function.
    """
    if key not in _kept:
        _kept[key] = make()
    return _kept[key]


def _start(name: str) -> None:
    global _running
    if name != _running:
        _kept.clear()
        _running = name


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table in ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow``, with this package on the path of Python workers that share the driver's disk."""
    df.sparkSession.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    name = f"{function.__module__}.{function.__qualname__}"

    @wraps(function)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _start(name)
        yield from function(batches)

    return df.mapInArrow(run, schema)
