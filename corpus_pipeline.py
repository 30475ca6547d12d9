"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supportlens.llm.decontamination import without_benchmark_passages
from supportlens.llm.frames import read_table, stored
from supportlens.llm.near_duplicates import without_near_duplicates
from supportlens.llm.packing import packed_sequences
from supportlens.llm.repeated_passages import with_repeats_cut
from supportlens.llm.toxicity import without_toxic_documents

#: (name, function of (spark, docs, data_dir)); each works on what the one before it kept.
STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", with_repeats_cut),
    ("decontamination", without_benchmark_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; every stage's result is written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
