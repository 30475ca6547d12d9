"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_nullable_key(
    left: DataFrame, right: DataFrame, key: str, right_key: str | None = None
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on one nullable key, with null keys spread out.

    A null key never matches, but a plain shuffle join still hashes every
    null-key row into one partition; when most rows lack the key (first
    contacts have no parent, for one) that task holds most of the data.
    Here the join runs on (key is null, key or a hash of the row): null-key rows
    carry ``True`` in the first part, so they still match nothing, while the
    hash spreads them evenly and is the same if a task runs again.  ``right`` must carry the key once per row it
    should match; its key column is dropped from the output.
    """
    right_key = right_key or key
    lk = left.withColumns(
        {
            "__key_missing": F.col(key).isNull(),
            "__key": F.coalesce(
                F.col(key).cast("string"), F.xxhash64(*left.columns).cast("string")
            ),
        }
    )
    rk = right.withColumns(
        {"__key_missing": F.lit(False), "__key": F.col(right_key).cast("string")}
    ).drop(right_key)
    return lk.join(rk, ["__key_missing", "__key"], "left").drop("__key_missing", "__key")
