"""Near-duplicate documents by min-max hashing.

Every random permutation of a document's word shingles gives two values, the
smallest and the largest, so a signature of 128 values takes 64 permutations.
Documents that agree in a band of four values are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..operators.components import connected_components
from .frames import map_batches, read_table, stored
from .textbytes import mix, utf8_bytes, word_hashes

PERMUTATIONS = 64
#: At similarity 0.8 a pair misses all 32 bands of four with a chance of 5e-8.
BAND_ROWS = 4
#: At similarity 0.8 a pair agrees in fewer of the 128 values with a chance of 2e-8.
LEAST_AGREEMENT = 76

_DRAWS = np.random.default_rng(88).integers(0, 2**32, (2, PERMUTATIONS), dtype=np.uint32)
_FACTORS, _SHIFTS = _DRAWS[0] | np.uint32(1), _DRAWS[1]


def _shingle_sets(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text of a batch, as 64-bit hashes."""
    words, ends = word_hashes(*utf8_bytes(batch.column("text")))
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        own = words[start:end]
        n = max(1, len(own) - width + 1) if len(own) else 0
        shingles = np.zeros(n, np.uint64)
        for i in range(min(width, len(own))):
            shingles = mix(shingles, 1) + own[i : i + n]
        yield np.unique(mix(shingles, 2 + min(width, len(own))))


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest and the largest value of each permutation."""
    least, most = np.full(PERMUTATIONS, 2**32 - 1, np.uint32), np.zeros(PERMUTATIONS, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 2048):
        values = short[i : i + 2048, None] * _FACTORS + _SHIFTS
        np.minimum(least, values.min(axis=0), out=least)
        np.maximum(most, values.max(axis=0), out=most)
    return np.concatenate([least, most])


def _bands(signature: np.ndarray) -> np.ndarray:
    """One key for each band of the signature."""
    bands = signature.astype(np.uint64).reshape(-1, BAND_ROWS)
    keys = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        keys = mix(keys, 3) + column
    return mix(keys, 4).view(np.int64)


def _signatures(df: DataFrame, width: int) -> DataFrame:
    """Per document its set's size, a 128-bit fingerprint of the set, and the band keys."""
    schema = "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>"

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, bands = [], [], []
            for s in _shingle_sets(batch, width):
                sizes.append(len(s))
                prints.append([mix(s, 5).sum(dtype=np.uint64), mix(s, 6).sum(dtype=np.uint64)])
                bands.append(_bands(_signature(s)) if len(s) else np.zeros(0, np.int64))
            a, b = np.array(prints, np.uint64).reshape(-1, 2).T.copy().view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(a), pa.array(b), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "print_a", "print_b", "bands"],
            )

    return map_batches(df.select(F.col("doc_id").cast("long"), "text"), sign, schema)


def _full_sets(df: DataFrame, width: int) -> DataFrame:
    """The shingles of each document, and the last byte of each value of its signature."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_shingle_sets(batch, width))
            columns = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())), pa.array([_signature(s).astype(np.uint8).tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "shingles", "signature"])

    return map_batches(df.select(F.col("doc_id").cast("long").alias("id"), "text"), build, "id long, shingles array<long>, signature binary")


def _similar_enough(shared: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * shared >= percent * (a + b - shared)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left, right = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    both = pairs.join(right, "b").join(left, "a")
    return both.where(_similar_enough(shared, F.size("set_a"), F.size("set_b"), percent)).select("a", "b")


def _first_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix the index of the first one that links lead to."""
    first = np.arange(len(linked))
    while True:
        lower = np.where(linked, first, len(linked)).min(axis=1)
        if (lower == first).all():
            return first
        first = lower


def _missing_links(linked: np.ndarray, side: np.ndarray) -> list[tuple[int, int]]:
    """Links (i, j) that connect what ``linked`` does, beyond those within each of two sides.

    If all rows are on one side, nothing is known yet and its own links are returned.
    """
    first = _first_reached(linked)
    known = np.arange(len(linked)) if side.all() else _first_reached(linked & (side[:, None] == side))
    roots = np.flatnonzero((known == np.arange(len(linked))) & (first != known))
    return list(zip(first[roots].tolist(), roots.tolist()))


def _similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets are similar enough to which."""
    owner, sizes = np.repeat(np.arange(len(sets)), [len(x) for x in sets]), np.array([len(x) for x in sets])
    _, shingle, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    kept = seen[shingle] > 1
    owner, shingle = owner[kept], np.unique(shingle[kept], return_inverse=True)[1]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    shared = np.diag(sizes).astype(np.float32)
    for at in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, 8192):
        part = slice(*np.searchsorted(shingle, [at, at + 8192]))
        has = np.zeros((len(sets), 8192), np.float32)
        has[owner[part], shingle[part] - at] = 1
        shared += has @ has.T
    np.fill_diagonal(shared, sizes)
    return 100 * shared.astype(np.int64) >= percent * (sizes[:, None] + sizes - shared.astype(np.int64))


def _similar_signatures(signatures: list[np.ndarray], least: int) -> np.ndarray:
    """Which of the signatures agree in ``least`` places or more."""
    values = np.stack(signatures)
    if len(values) <= 64:  # most groups are small
        return (values[:, None] == values).sum(axis=2) >= least
    agree = np.zeros((len(values), len(values)), np.uint8)
    for place in np.ascontiguousarray(values.T):
        agree += place[:, None] == place
    return agree >= least


def _links_in_groups(members: DataFrame, values: DataFrame, similar: Callable[[list[np.ndarray]], np.ndarray], block: int) -> DataFrame:
    """Links (a, b) that connect whatever is similar within each group.

    Takes ``members`` (id, group) and ``values`` (id, value).  Groups of more
    than ``block`` members are dealt into blocks, and every two blocks meet.
    Two blocks return only the links between what each of them leaves apart by
    itself, so a large group of similar members has about one link for each.
    """
    counts = members.groupBy("group").agg(F.ceil(F.count("*") / block).alias("blocks"))
    dealt = members.join(counts, "group").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    dealt = dealt.select("id", "group", "own", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other"))
    keys = [F.col("group"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    rows = dealt.select("id", *keys, (F.col("own") <= F.col("other")).alias("first")).join(values, "id").select("group", "low", "high", "first", "id", "value")
    binary = dict(values.dtypes)["value"] == "binary"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, sides, own, found = None, [], [], [], []

        def close() -> None:
            if len(own) > 1:
                found.extend((ids[i], ids[j]) for i, j in _missing_links(similar(own), np.array(sides)))

        def links() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], ["a", "b"])

        for batch in batches:
            names = zip(*(batch.column(c).to_pylist() for c in ("group", "low", "high")))
            for key, node, side, value in zip(names, batch.column("id").to_pylist(), batch.column("first").to_pylist(), batch.column("value")):
                if key != current:
                    close()
                    current, ids, sides, own = key, [], [], []
                ids.append(node)
                sides.append(side)
                own.append(np.frombuffer(value.as_py(), np.uint8) if binary else value.values.to_numpy())
            yield links()
            found.clear()
        close()
        yield links()

    ordered = rows.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high", "id")
    return map_batches(ordered, compare, "a long, b long")


def _unsettled_families(entries: DataFrame, known: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Documents (id, group) that may have links beyond the ``known`` components.

    Buckets (id, key) also bring unlike documents together.  In a large corpus
    chains of such buckets connect most short texts, so only documents with
    similar signatures form a family.
    """

    def apart(df: DataFrame, key: str) -> DataFrame:
        labels = df.join(known, "id", "left").select(key, F.coalesce("component", "id").alias("component"))
        return df.join(labels.groupBy(key).agg((F.min("component") < F.max("component")).alias("apart")).where("apart"), key).select("id", F.col(key).alias("group"))

    still_open = stored(apart(entries, "key"), "open-buckets")
    # Other similarities keep the same distance to the agreement that they lead to expect.
    least = LEAST_AGREEMENT - round((80 - percent) * 2 * PERMUTATIONS / 100)
    alike = _links_in_groups(still_open, sets.select("id", F.col("signature").alias("value")), lambda own: _similar_signatures(own, least), 1024)
    return stored(apart(connected_components(alike).withColumnRenamed("component", "family"), "family"), "families")


def near_duplicates(df: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Takes ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the
    set), ``component_id`` (the smallest doc_id that links lead to, itself
    included) and ``kept`` (whether it is that document).  A text of fewer
    words is one shingle.  Null, empty and blank texts have an empty set and
    stay alone.  A row without doc_id has no component and is kept.

    Equal sets become one node first.  In every bucket of a band all nodes are
    then compared with one of them, the leader.  Where buckets still hold several
    components, documents with similar signatures are compared with each other, in
    blocks of bounded size that return a link for each document at most.  So no
    group grows to rows for all its pairs.
    """
    documents = df.select("doc_id", "text")
    signed = stored(_signatures(documents, width), "signatures")
    same = ["print_a", "print_b", "n_shingles"]
    nodes = signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    nodes = stored(nodes, "shingle-sets")

    entries = nodes.select("id", F.col("n_shingles").alias("n"), F.explode("bands").alias("key"))
    buckets = entries.groupBy("key").count().where("count > 1").select("key")
    entries = stored(entries.join(buckets, "key"), "buckets")
    needed = entries.select(F.col("id").alias("doc_id")).distinct()
    sets = stored(_full_sets(documents.join(needed, "doc_id"), width), "full-sets")

    draw = F.struct(F.xxhash64(F.pmod("key", F.lit(4)), "id").alias("draw"), "id")
    leaders = entries.groupBy("key").agg(F.min(draw)["id"].alias("leader"))
    stars = entries.join(leaders, "key").where("id <> leader").select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b"))
    links = stored(_confirmed(stars.distinct(), sets, percent), "links")

    families = _unsettled_families(entries, connected_components(links), sets, percent)
    within = _links_in_groups(families, sets.select("id", F.col("shingles").alias("value")), lambda own: _similar_sets(own, percent), 256)
    groups = connected_components(links.union(within))

    labels = nodes.join(groups, "id", "left").select(*same, F.coalesce("component", "id").alias("of_set"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("of_set", "doc_id"))
    return (
        signed.join(labels, same, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=2)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest doc_id.

    Rows are told apart by doc_id and text, so ids may repeat or be missing.
    Of rows equal in both one is left.  Rows without words all stay.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    repeated = stored(rows.where(F.col("text").rlike(r"[^ \t\n\x0B\f\r]")).groupBy("_row").count().where("count > 1").select("_row"), "repeated-rows")
    if not repeated.isEmpty():
        rows = rows.join(repeated, "_row", "left_anti").unionByName(rows.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]))
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id").distinct()
    named = groups.join(rows.select("_row", "doc_id").distinct(), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = named.groupBy("component_id").agg(first["_row"].alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)
