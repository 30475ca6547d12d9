"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from .frames import stored


def id_remainder(modulus: int) -> Column:
    """crc32 of doc_id as text, modulo ``modulus``: a fixed split of documents into folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, fold: Column, rows: int) -> DataFrame:
    """At most ``rows`` documents of ``fold`` with a label, as stored (doc_id, text, label double).

    The choice depends on a hash of doc_id alone, so it is the same in every
    run.  Null labels are left out, and so are repeated ids with both labels.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & fold).groupBy("doc_id")
    known = known.agg(F.min(label).alias("label"), F.max(label).alias("other")).where("label = other").select("doc_id", F.col("label").cast("double"))
    chosen = known.orderBy(F.xxhash64(F.lit(5), "doc_id"), "doc_id").limit(rows)
    return stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-sample")
