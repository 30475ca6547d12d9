"""Turning a plan over a table bundle into a job over a data folder."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import Tables, load_tables


def job(plan: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``plan(tables, **params)`` as ``job(spark, data_dir, **params)``.

    ``data_dir`` holds one ``<table>.parquet`` per support table.
    """

    @functools.wraps(plan)
    def run(spark: SparkSession, data_dir: str, **params) -> DataFrame:
        return plan(load_tables(spark, data_dir), **params)

    run.plan = plan
    return run


def group_columns(by) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


__all__ = ["Tables", "group_columns", "job"]
