"""Removing long byte strings that occur more than once in a corpus.

A suffix array of the whole corpus doesn't fit one machine, but two copies of
a passage always share an anchor: of the hashed substrings in a window of
fixed length, the smallest depends on the window's bytes alone.  Contexts of
equal anchors are brought together, and for each anchor an enhanced suffix
array of its contexts (sorted, with common-prefix lengths) is scanned with a
stack.  The intervals of the scan form the tree of repeats that can't be
extended to the right; comparing what precedes the anchor within an interval
extends them to the left.  The result holds for all occurrences.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .frames import map_batches, read_table, stored
from .textbytes import SLICE_BYTES, mix, prefix_sums, range_hashes, utf8_bytes

#: A passage has over 50 words, or is long without them; 51 words have 101 bytes at least.
PASSAGE_WORDS, PASSAGE_BYTES = 51, 400
_LEAST_PASSAGE = 2 * PASSAGE_WORDS - 1

_PLACE_BITS = np.uint64(SLICE_BYTES.bit_length())


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of each full window, in two passes over blocks of the width."""
    blocks = np.full(-(-len(values) // width) * width, 2**64 - 1, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(values) - width + 1], ahead[width - 1 : len(values)])


def _anchors(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of strings of ``length`` bytes with a common anchor, the smallest substring of half the length.

    Yields arrays: hash of the anchor, hash of all bytes of the run, first and
    last start of a string, start of the anchor.
    """
    half = length // 2
    for at in range(0, len(data) - length + 1, SLICE_BYTES - length):
        part = data[at : at + SLICE_BYTES - 1]
        sums = prefix_sums(part)
        starts = np.arange(len(part) - half + 1)
        hashes = range_hashes(sums, starts, starts + half)
        least = _window_minimum(hashes >> _PLACE_BITS << _PLACE_BITS | starts.astype(np.uint64), length - half + 1)
        anchor = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], len(anchor)) - 1
        place = anchor[first]
        whole = mix(range_hashes(sums, first, last + length) + (place - first).astype(np.uint64))
        yield hashes[place], whole, first + at, last + at, place + at


def _all_anchors(documents: DataFrame, length: int) -> DataFrame:
    schema = "row long, anchor long, context long, first long, last long, place long"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = utf8_bytes(batch.column("text"))
            rows = batch.column("row").to_numpy()
            found = [[np.zeros(0, np.int64)] * 6]
            for i in np.flatnonzero(np.diff(ends) >= length).tolist():
                for arrays in _anchors(data[ends[i] : ends[i + 1]], length):
                    found.append([np.full(len(arrays[0]), rows[i]), *(a.view(np.int64) for a in arrays)])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], schema.replace(" long", "").split(", "))

    return map_batches(documents, find, schema)


def _with_bytes(documents: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """Add the bytes from the anchor on (``after``) and those before it in reverse (``before``)."""
    own = places.groupBy("row").agg(F.collect_list(F.struct("anchor", "first", "last", "place", "large")).alias("places"))
    schema = "row long, anchor long, first long, last long, place long, large boolean, after binary, before binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = utf8_bytes(batch.column("text"))
            for i, (row, own) in enumerate(zip(batch.column("row").to_pylist(), batch.column("places").to_pylist())):
                text = data[ends[i] : ends[i + 1]].tobytes()
                out = [
                    {"row": row, **x, "after": text[x["place"] : x["last"] + length], "before": text[x["first"] : x["place"]][::-1]} for x in own
                ]
                yield pa.RecordBatch.from_pylist(out, fields)

    long, binary = pa.int64(), pa.binary()
    fields = pa.schema(
        [("row", long), ("anchor", long), ("first", long), ("last", long), ("place", long), ("large", pa.bool_()), ("after", binary), ("before", binary)]
    )
    return map_batches(documents.join(own, "row"), cut, schema)


def _common_prefixes(strings: pa.Array) -> np.ndarray:
    """Length of the common prefix of each string and the one before it."""
    data, ends = utf8_bytes(strings)
    sizes = np.diff(ends)
    table = np.zeros((len(sizes), int(sizes.max(initial=0)) + 1), np.uint8)
    table[np.arange(table.shape[1]) < sizes[:, None]] = data
    differ = table[1:] != table[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), table.shape[1])
    return np.append(0, np.minimum(common, np.minimum(sizes[1:], sizes[:-1])))


class _IntervalTree:
    """Stack scan over the sorted contexts of one anchor.

    Each stack entry has the length that its members have in common with the
    entry below, and the members in the order of what precedes the anchor.
    When an interval closes, the smaller side goes into the larger.  In that
    order, a member's neighbours are those that share most to the left.
    """

    def __init__(self, length: int):
        self.length, self.stack, self.rows, self.left, self.right = length, [], [], [], []

    def add(self, row: tuple[int, int], before: bytes, common: int) -> None:
        while len(self.stack) > 1 and self.stack[-1][0] > common:
            self._close()
        i = len(self.rows)
        self.rows.append((*row, len(before)))
        self.left.append(0)
        self.right.append(0)
        self.stack.append((common, [(int.from_bytes(before.ljust(self.length, b"\0")), i)]))

    def _close(self) -> None:
        common, small = self.stack.pop()
        below, large = self.stack.pop()
        if len(small) > len(large):
            small, large = large, small
        for member in small:
            at = bisect_left(large, member)
            for near in large[max(0, at - 1) : at + 1]:
                same = self.length - -(-(member[0] ^ near[0]).bit_length() // 8)
                same = min(same, self.rows[member[1]][2], self.rows[near[1]][2])
                if same + common >= self.length:
                    for i in (member[1], near[1]):
                        self.left[i], self.right[i] = max(self.left[i], same), max(self.right[i], common)
            large.insert(at, member)
        self.stack.append((below, large))

    def repeats(self) -> Iterator[tuple[int, int, int]]:
        """Row, start and end of what each context shares with others in strings long enough."""
        while len(self.stack) > 1:
            self._close()
        for (row, place, _), left, right in zip(self.rows, self.left, self.right):
            if right:
                yield row, place - left, place + right


def _repeats_in_contexts(contexts: DataFrame, length: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, anchor, after = _IntervalTree(length), None, None
        for batch in batches:
            strings = batch.column("after")
            common = _common_prefixes(strings)
            if after is not None and len(batch):
                common[0] = _common_prefixes(pa.array([after, strings[0].as_py()], pa.binary()))[1]
            out = []
            for own, row, place, before, shared in zip(*(batch.column(c).to_pylist() for c in ("anchor", "row", "place", "before")), common.tolist()):
                if own != anchor:
                    out += tree.repeats()
                    tree, anchor, shared = _IntervalTree(length), own, 0
                tree.add((row, place), before, shared)
            after = strings[-1].as_py() if len(batch) else after
            yield ranges(out)
        yield ranges(list(tree.repeats()))

    def ranges(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
        columns = np.array(found, np.int64).reshape(-1, 3).T
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "start", "end"])

    ordered = contexts.select("anchor", "row", "place", "after", "before").repartition("anchor").sortWithinPartitions("anchor", "after")
    return map_batches(ordered, scan, "row long, start long, end long")


def _repeats_by_count(contexts: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many contexts: count each string, so that no task holds a group."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, first, after, before in zip(*(batch.column(c).to_pylist() for c in ("row", "first", "after", "before"))):
                sums = prefix_sums(np.frombuffer(before[::-1] + after, np.uint8))
                starts = np.arange(len(sums) - length)
                arrays = np.full(len(starts), row), starts + first, range_hashes(sums, starts, starts + length).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], ["row", "start", "string"])

    strings = stored(map_batches(contexts.select("row", "first", "after", "before"), hashed, "row long, start long, string long"), "strings")
    repeated = strings.groupBy("string").count().where("count > 1")
    return strings.join(repeated, "string").select("row", "start", (F.col("start") + length).alias("end"))


def _is_passage(run: bytes) -> bool:
    return len(run) >= PASSAGE_BYTES or len(run.split()) >= PASSAGE_WORDS


def _joined(parts: Sequence[bytes], between_words: bytes) -> bytes:
    """The parts in a row, with ``between_words`` wherever two words would run together."""
    out = b""
    for part in filter(None, parts):
        out += (b"" if not out or out[-1:].isspace() or part[:1].isspace() else between_words) + part
    return out


def _without_ranges(documents: DataFrame, ranges: DataFrame, wanted: Callable[[bytes], bool], between_words: bytes) -> DataFrame:
    own = ranges.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("ranges"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = utf8_bytes(batch.column("text"))
            kept, removed, spans = [], [], []
            for i, own in enumerate(batch.column("ranges").to_pylist()):
                text, runs = data[ends[i] : ends[i + 1]].tobytes(), []
                for x in own or ():
                    if runs and x["start"] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], x["end"])
                    else:
                        runs.append([x["start"], x["end"]])
                runs = [(start, end) for start, end in runs if wanted(text[start:end])]
                kept.append(_joined([text[a:b] for a, b in zip([0, *(end for _, end in runs)], [*(start for start, _ in runs), len(text)])], between_words))
                removed.append(sum(end - start for start, end in runs))
                spans.append(len(runs))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array(np.diff(ends)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                [*rest, "n_bytes", "n_removed", "n_spans", "kept"],
            )

    joined = documents.join(own, "row", "left").drop("row")
    rest = [c for c in joined.columns if c not in ("text", "ranges")]
    schema = ", ".join([*(f"`{c}` {joined.schema[c].dataType.simpleString()}" for c in rest), "n_bytes long, n_removed long, n_spans long, kept binary"])
    return map_batches(joined, remove, schema)


def remove_repeated_passages(
    df: DataFrame,
    *,
    length: int = 400,
    large_group: int = 50_000,
    carry: Sequence[str] = (),
    wanted: Callable[[bytes], bool] = bool,
    between_words: bytes = b"",
) -> DataFrame:
    """Cut every byte that is covered by a string of ``length`` bytes which also starts anywhere else.

    Takes ``doc_id`` and ``text`` as UTF-8.  Returns one row per input row:
    ``doc_id``, the columns in ``carry``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs) and ``kept``, the remaining bytes, which can begin or end
    inside a character.
    Strings overlap freely, never cross documents, and are judged on the
    input, so all copies go.  Null and empty texts, and texts shorter than
    ``length``, lose nothing.  Runs of covered bytes for which ``wanted`` is
    false stay.  ``between_words`` goes where a cut would join two words; it
    isn't counted.  Repeated rows are copies of each other and lose what they share.

    Anchors with over ``large_group`` different contexts are split: their
    strings are counted one by one instead of being scanned in one task.
    """
    documents = df.select("doc_id", "text", *carry, F.xxhash64("doc_id", "text").alias("row"))
    texts = documents.select("row", "text")
    # Most anchors occur once.  Counting the hashes alone first keeps the rest of them out of the shuffle's output.
    often = _all_anchors(texts, length).groupBy("anchor").count().where("count > 1").select("anchor")
    anchors = stored(_all_anchors(texts, length).join(often, "anchor"), "repeated-anchors")
    groups = anchors.groupBy("anchor").agg((F.min("context") == F.max("context")).alias("alike"))
    repeated = stored(anchors.join(groups, "anchor"), "compared-anchors")

    mixed = repeated.where("not alike")
    contexts = stored(
        mixed.groupBy("anchor", "context").agg(F.count("*").alias("copies"), F.min(F.struct("row", "first", "last", "place")).alias("one")), "contexts"
    )
    whole = repeated.where("alike").select("row", "first", "last").union(
        mixed.join(contexts.where("copies > 1").select("anchor", "context"), ["anchor", "context"]).select("row", "first", "last")
    )
    whole = whole.select("row", F.col("first").alias("start"), (F.col("last") + length).alias("end"))

    large = contexts.groupBy("anchor").count().where(F.col("count") > large_group).select("anchor", F.lit(True).alias("large"))
    places = contexts.join(large, "anchor", "left").select("anchor", "one.*", F.coalesce("large", F.lit(False)).alias("large"))
    places = _with_bytes(texts, places, length)
    if not large.isEmpty():
        places = stored(places, "context-bytes")
        whole = whole.union(_repeats_by_count(places.where("large"), length))
    return _without_ranges(documents, whole.union(_repeats_in_contexts(places.where("not large"), length)), wanted, between_words)


def _text_left() -> Column:
    """The remaining bytes as text, without characters that a cut has split."""
    text = F.col("kept").cast("string")
    return F.when(F.col("n_removed") > 0, F.replace(F.make_valid_utf8(text), F.lit("\uFFFD"), F.lit(""))).otherwise(text)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document, as a digest and as text."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), _text_left().alias("text"))


def with_repeats_cut(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with repeated passages cut from their texts; documents of which nothing is left go.

    Repeats are looked for from the fewest bytes that 51 words can have, and
    cut if they have over 50 words, or 400 bytes in fewer words.  A cut between two
    words leaves a blank.
    Characters that a cut has split are dropped, and so are replacement
    characters (U+FFFD) in a text with cuts.  Null texts become empty, and
    ``n_chars`` follows the new text.
    """
    cut = remove_repeated_passages(docs, length=_LEAST_PASSAGE, carry=[c for c in docs.columns if c not in ("doc_id", "text")], wanted=_is_passage, between_words=b" ")
    left = cut.where("n_bytes = 0 or n_removed < n_bytes").withColumn("text", _text_left())
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)
