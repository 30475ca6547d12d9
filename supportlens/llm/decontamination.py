"""Finding documents that contain benchmark passages, whole or in another order.

Greedy string tiling covers a benchmark item with the longest word sequences
that it shares with a document, without overlaps.  The covered share does not
drop when sentences are moved.  Only documents that share short sequences, the
seeds, with an item are compared with it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from .frames import map_batches, read_table, stored
from .textbytes import PUNCTUATION, mix, utf8_bytes, window_hashes, word_hashes

#: Bits of the filter that is sent to all tasks, so 2 MB for a benchmark of any size.
_FILTER_BITS = 1 << 24
_PROBES = 3


def _probes(seeds: np.ndarray) -> np.ndarray:
    return np.stack([mix(seeds, 40 + i) % np.uint64(_FILTER_BITS) for i in range(_PROBES)])


def _words(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    words, ends = word_hashes(*utf8_bytes(batch.column("text")), PUNCTUATION)
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        yield words[start:end]


def _item_seeds(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Per item its words, their distinct seeds, how often each occurs, and the filter bits of the seeds."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = list(_words(batch))
            seeds, times = zip(*(np.unique(window_hashes(w, min(seed_words, max(1, len(w)))), return_counts=True) for w in words)) if words else ((), ())
            lists = [[x.view(np.int64) for x in words], [x.view(np.int64) for x in seeds], times, [np.unique(_probes(x)).view(np.int64) for x in seeds]]
            columns = [pa.array(x, pa.list_(pa.int64())) for x in lists]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), *columns], ["item_id", "words", "seeds", "times", "bits"])

    chosen = benchmark.select(F.col("item_id").cast("long"), "text")
    return map_batches(chosen, build, "item_id long, words array<long>, seeds array<long>, times array<long>, bits array<long>")


def _seed_filter(items: DataFrame) -> np.ndarray:
    """A Bloom filter of all seeds, as one boolean for each bit."""
    cells = items.select(F.explode("bits").alias("bit")).groupBy(F.shiftright("bit", 6).alias("cell"))
    rows = cells.agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).collect()  # 2**18 rows at most
    packed = np.zeros(_FILTER_BITS // 64, np.int64)
    for row in rows:
        packed[row.cell] = row.bits
    return packed.view(np.uint8)


def _shared_stretches(documents: DataFrame, filter_bits: np.ndarray, seed_words: int) -> DataFrame:
    """Of each document the seeds that pass the filter, and the words under them, with a zero where words are left out."""
    shared = documents.sparkSession.sparkContext.broadcast(filter_bits)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            rows, seeds, words = [], [], []
            for i, own in enumerate(_words(batch)):
                found = window_hashes(own, seed_words)
                hit = np.ones(len(found), bool)
                for probe in _probes(found).astype(np.int64):
                    hit &= (bits[probe >> 3] >> (probe & 7).astype(np.uint8) & 1).astype(bool)
                if hit.any():
                    under = np.convolve(hit, np.ones(seed_words, int)) > 0
                    edge = np.flatnonzero(under[1:] & ~under[:-1]) + 1
                    kept = np.where(under, own, np.uint64(0))
                    under[edge - 1] = True
                    rows.append(i)
                    seeds.append(np.unique(found[hit]).view(np.int64))
                    words.append(kept[under].view(np.int64))
            chosen = batch.select(["row", "doc_id"]).take(pa.array(rows, pa.int64()))
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (seeds, words)]
            yield pa.RecordBatch.from_arrays([*chosen.columns, *lists], ["row", "doc_id", "seeds", "stretches"])

    return map_batches(documents, find, "row long, doc_id long, seeds array<long>, stretches array<long>")


def tiles(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of two word sequences: (start in item, start in text, length), longest first.

    Running Karp-Rabin matching looks for long matches first, with a search
    length that halves down to ``least``.  Words equal to 0 match nothing.
    """
    free = [item != 0, text != 0]
    found, size = [], max(least, 1 << max(0, len(item).bit_length() - 1))
    while True:
        places = defaultdict(list)
        open_windows = [np.flatnonzero(np.convolve(f, np.ones(size, int), "valid") == size) if len(f) >= size else [] for f in free]
        hashes = [window_hashes(x, size) for x in (item, text)]
        for j in open_windows[1]:
            places[int(hashes[1][j])].append(int(j))
        matches = []
        for i in open_windows[0]:
            for j in places.get(int(hashes[0][i]), ()):
                if i and j and free[0][i - 1] and free[1][j - 1] and item[i - 1] == text[j - 1]:
                    continue  # part of the match that starts before
                n = min(len(item) - i, len(text) - j)
                same = (item[i : i + n] == text[j : j + n]) & free[0][i : i + n] & free[1][j : j + n]
                matches.append((n if same.all() else int(same.argmin()), int(i), j))
        again = False
        for n, i, j in sorted(matches, key=lambda m: (-m[0], m[1], m[2])):
            both = free[0][i : i + n] & free[1][j : j + n]
            if both.all():
                found.append((i, j, n))
                free[0][i : i + n] = free[1][j : j + n] = False
            else:
                again = True  # what is left of it may still be long enough
        if not again:
            if size == least:
                return found
            size = max(least, size // 2)


def contaminated(df: DataFrame, benchmark: DataFrame, *, seed_words: int = 5, covered: float = 0.6) -> DataFrame:
    """Pairs of a document and a benchmark item of which it contains the share ``covered`` or more.

    Takes ``doc_id`` and ``text``, and ``item_id`` and ``text``.  Words are runs
    of letters and digits without regard to A-Z case; tiles have ``seed_words``
    words or more.  Returns ``doc_id``, ``item_id``, ``item_words``,
    ``covered_words``, ``n_tiles`` and ``coverage``.  Documents without a match
    don't appear; null and empty texts match nothing, nor do items with fewer
    than ``seed_words`` words, which are too short to tell.
    """
    items = stored(_item_seeds(benchmark, seed_words).where(F.size("words") >= seed_words), "benchmark-seeds")
    documents = df.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long"), "text")
    stretches = stored(_shared_stretches(documents, _seed_filter(items), seed_words), "shared-stretches")

    item_seeds = items.select("item_id", F.size("words").alias("item_words"), F.explode(F.arrays_zip("seeds", "times")).alias("seed"))
    item_seeds = item_seeds.select("item_id", "item_words", F.col("seed.seeds").alias("seed"), F.col("seed.times").alias("times"))
    pairs = stretches.select("row", F.explode("seeds").alias("seed")).distinct().join(item_seeds, "seed").groupBy("row", "item_id", "item_words")
    # A tile has no more words than seed_words for each of its seeds, repeated ones included.
    pairs = pairs.agg(F.sum("times").alias("shared")).where(F.col("shared") * seed_words >= covered * F.col("item_words")).select("row", "item_id")
    both = pairs.join(stretches.drop("seeds"), "row").join(items.select("item_id", "words"), "item_id").select("doc_id", "item_id", "words", "stretches")

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for item, text in zip(batch.column("words"), batch.column("stretches")):
                item, text = (x.values.to_numpy(zero_copy_only=False).view(np.uint64) for x in (item, text))
                found = tiles(item, text, seed_words)
                out.append((len(item), sum(n for _, _, n in found), len(found)))
            columns = np.array(out, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("item_id"), *map(pa.array, columns)], ["doc_id", "item_id", "item_words", "covered_words", "n_tiles"]
            )

    tiled = map_batches(both, cover, "doc_id long, item_id long, item_words long, covered_words long, n_tiles long")
    return tiled.withColumn("coverage", F.col("covered_words") / F.col("item_words")).where(F.col("coverage") >= covered)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain passages of the benchmark."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without the documents that contain passages of the benchmark.

    Rows are judged one by one, so ids may repeat or be missing.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    found = contaminated(rows.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    return rows.join(found.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)
