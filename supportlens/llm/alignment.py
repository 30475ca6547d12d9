"""Aligning the tokens of two tokenizers over the same bytes.

Both tokenizers report where in the text each token lies.  These spans are
coarse: the tokens of one character share its span, and byte-fallback tokens
have empty ones.  There the bytes of the tokens themselves give the cuts.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from .frames import kept, map_batches, read_table, stored

#: Byte-level tokenizers write bytes that don't print as the characters from U+0100 on, in order.
_UNPRINTED = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_OF = {chr(b): b for b in range(256) if b not in _UNPRINTED} | {chr(256 + i): b for i, b in enumerate(_UNPRINTED)}
_BLANK = next(c for c, b in _BYTE_OF.items() if b == 32)

#: A link is one number: the first tokenizer's id, the second's, and whether either token ends here.
_ID_BITS, _A_ENDS, _B_ENDS = 30, 1 << 60, 1 << 61
_PAIR = (1 << 60) - 1
#: Words start at a blank after a character that isn't white space.
_WORD = re.compile(r" [^ ]*(?:(?<!\S) [^ ]*)*")
_BLANK_IN_WORD = re.compile(r"\s ")
_SIGN = re.compile(r"([A-Za-z])([,.])(?= [^ ]|\Z)")
#: Marks a sign that follows a word without a blank.  UTF-8 texts can't hold this code point.
_AFTER_WORD = "\udc00"
_LONG_WORD, _MOST_WORDS, _BLOCK_WORDS = 200, 600_000, 300_000


def token_ends(spans: Sequence[tuple[int, int]], pieces: Sequence[bytes]) -> list[int]:
    """The byte at which each token ends: by its span if that is as long as the token, else by the token's bytes."""
    ends, at = [], 0
    for (start, end), piece in zip(spans, pieces):
        at = end if end - start == len(piece) else at + len(piece)
        ends.append(at)
    return ends


def align(a: Sequence[int], a_ends: Sequence[int], b: Sequence[int], b_ends: Sequence[int]) -> tuple[bytes, str]:
    """All pairs of overlapping tokens in order, and the groups between common cuts as ``a1,a2|b1;a3|b2,b3``.

    Each pair is the stretch between two neighbouring cuts.
    """
    links, groups, i, j, from_i, from_j = array("q"), [], 0, 0, 0, 0
    while i < len(a):
        link, end_a, end_b = a[i] << _ID_BITS | b[j], a_ends[i], b_ends[j]
        if end_a == end_b:
            i, j = i + 1, j + 1
            links.append(link | _A_ENDS | _B_ENDS)
            groups.append(f"{a[from_i]}|{b[from_j]}" if i - from_i == j - from_j == 1 else f"{','.join(map(str, a[from_i:i]))}|{','.join(map(str, b[from_j:j]))}")
            from_i, from_j = i, j
        elif end_a < end_b:
            i += 1
            links.append(link | _A_ENDS)
        else:
            j += 1
            links.append(link | _B_ENDS)
    return links.tobytes(), ";".join(groups)


class Aligner:
    """Aligns a byte-level tokenizer with a sentencepiece model that puts a blank before the text.

    Texts repeat their words, so each word is aligned once and kept, up to a
    fixed number.  That is right if no token reaches across a blank after a
    word.  If the vocabularies don't ensure it, whole texts are aligned.
    """

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.a.get_vocab_size(with_added_tokens=False)
        self.a_bytes = [bytes(map(_BYTE_OF.__getitem__, self.a.id_to_token(i))) for i in range(size)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        split = json.loads(definition)["pre_tokenizer"] or {}
        own = not json.loads(definition)["normalizer"] and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        self.by_word = own and not any("▁" in p.lstrip("▁") for p in pieces)
        self.signs: dict[str, tuple[bytes, str] | None] = {}
        for sign in ",." if self.by_word and not any(re.search("[A-Za-z][,.]", p) for p in pieces) else "":
            self.signs[_AFTER_WORD + sign] = align([self.a.token_to_id(sign)], [1], [pieces.index(sign)], [1])
        self.known = dict(self.signs)

    def _align(self, words: list[str]) -> Iterator[tuple[bytes, str] | None]:
        """Links and groups of each word with a blank before it; None if its tokens don't give back its bytes."""
        plain = [self.by_word and w.isascii() and w.isalpha() for w in words]  # never split before merging
        others = iter(self.a.encode_batch([" " + w for w, x in zip(words, plain) if not x], add_special_tokens=False))
        tokenize = self.a.model.tokenize
        second = self.b.encode(words, return_type="offset_mapping", num_threads=1)
        for word, is_plain, y in zip(words, plain, second):
            if is_plain:
                tokens = tokenize(_BLANK + word)
                # These spans count bytes, two for the sign that stands for the blank.
                a, spans_a = [t.id for t in tokens], [(max(0, t.offsets[0] - 1), t.offsets[1] - 1) for t in tokens]
            else:
                x = next(others)
                a, spans_a = x.ids, x.offsets
            data, b = b" " + word.encode(), y["ids"]
            pieces_a, pieces_b = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
            if b"".join(pieces_a) != data or b"".join(pieces_b) != data:
                yield None
                continue
            # The second tokenizer adds the blank itself, so its spans don't count it.
            if len(data) == len(word) + 1:  # one byte each, so the spans are the cuts
                yield align(a, [end for _, end in spans_a], b, [end + 1 for _, end in y["offsets"]])
                continue
            at = [0, *accumulate(len(c.encode()) for c in " " + word)]
            spans_a = [(at[start], at[end]) for start, end in spans_a]
            spans_b = [(at[start + (i > 0)], at[end + 1]) for i, (start, end) in enumerate(y["offsets"])]
            yield align(a, token_ends(spans_a, pieces_a), b, token_ends(spans_b, pieces_b))

    def words_of(self, text: str) -> list[str]:
        """Parts of a text: words, to be read with a blank before them, and commas and full stops right after words, marked as such."""
        if not self.by_word:
            return [text]
        if self.signs:
            text = _SIGN.sub(rf"\1 {_AFTER_WORD}\2", text)
        odd = _BLANK_IN_WORD.search(" " + text)
        words = [w[1:] for w in _WORD.findall(" " + text)] if odd else text.split(" ")
        # A blank at the end is no word: the second tokenizer adds none before an empty text.
        return words if words[-1] else [*words[:-2], words[-2] + " "]

    def __call__(self, text: str) -> tuple[list[str], list[tuple[bytes, str]]]:
        """The words of a text, and (links, groups) of each; nothing for texts without tokens or whose tokens lose bytes."""
        if not text:
            return [], []
        words = self.words_of(text)
        new = [w for w in set(words) if w not in self.known]
        if len(self.known) + len(new) > _MOST_WORDS:
            self.known, new = dict(self.signs), list({*words} - {*self.signs})
        for at in range(0, len(new), 1000):
            self.known.update(zip(new[at : at + 1000], self._align(new[at : at + 1000])))
        found = [self.known[w] for w in words]
        for word in new:
            if len(word) > _LONG_WORD:
                del self.known[word]
        return ([], []) if None in found else (words, found)


def _aligner(definition: str, model: bytes) -> Aligner:
    """The aligner of this process, with the words it has seen."""
    return kept(hash((definition, model)), lambda: Aligner(definition, model))


_LISTS = pa.list_(pa.int64())
_PARTS = pa.schema(
    [("block", pa.int64()), ("doc_id", pa.int64()), ("data", pa.binary()), ("digest", pa.string()), ("sizes", _LISTS), ("pairs", _LISTS), ("counts", _LISTS)]
)


class _Block:
    """Consecutive documents of one task.  Each distinct word has a number, which stands for it in the documents."""

    def __init__(self, name: int):
        self.name, self.numbers, self.links, self.total = name, {}, [], 0
        self.ids: list[int | None] = []
        self.words: list[np.ndarray] = []
        self.digests: list[str] = []

    def add(self, doc_id: int | None, words: list[str], aligned: list[tuple[bytes, str]]) -> None:
        for word, (own, _) in zip(words, aligned):
            if word not in self.numbers:
                self.numbers[word] = len(self.numbers)
                self.links.append(own)
        self.ids.append(doc_id)
        self.words.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        self.digests.append(sha256(";".join([x for _, x in aligned]).encode()).hexdigest() if words else "")
        self.total += len(words)

    def is_full(self) -> bool:
        return len(self.numbers) >= _BLOCK_WORDS or self.total >= 20 * _BLOCK_WORDS

    def batches(self) -> Iterator[pa.RecordBatch]:
        """One row with the links of all words and how often each pair is linked, then one for each document."""
        sizes = np.array([len(x) // 8 for x in self.links], np.int64)
        times = np.bincount(np.concatenate([np.zeros(0, np.int32), *self.words]), minlength=len(sizes))
        own = np.frombuffer(b"".join(self.links), np.int64)
        pairs, place = np.unique(own & _PAIR, return_inverse=True)
        counts = np.zeros(len(pairs), np.int64)
        np.add.at(counts, place, np.repeat(times, sizes))
        short = (place << 2 | own >> 60).astype(np.int32)
        yield self._batch([[self.name], [None], [short.tobytes()], [None], [sizes], [pairs], [counts]])
        for at in range(0, len(self.ids), 1000):
            part = slice(at, at + 1000)
            n = len(self.ids[part])
            yield self._batch([[self.name] * n, self.ids[part], [w.tobytes() for w in self.words[part]], self.digests[part], *[[None] * n] * 3])

    @staticmethod
    def _batch(columns: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PARTS)], schema=_PARTS)


def _aligned_blocks(df: DataFrame, a_file: str, b_file: str) -> DataFrame:
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        shared = df.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, name = _aligner(*shared.value), TaskContext.get().partitionId() << 32
        block = _Block(name)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                block.add(doc_id.as_py(), *aligner(text.as_py() or ""))
                if block.is_full():
                    yield from block.batches()
                    block = _Block(block.name + 1)
        yield from block.batches()

    schema = "block long, doc_id long, data binary, digest string, sizes array<long>, pairs array<long>, counts array<long>"
    return map_batches(df.select(F.col("doc_id").cast("long"), "text"), align, schema)


def _pair_counts(blocks: DataFrame) -> DataFrame:
    """For each block the corpus-wide counts of its id pairs, in the pairs' order; negative unless the highest of the second id."""
    found = blocks.where("pairs is not null").select("block", F.explode(F.arrays_zip("pairs", "counts")).alias("x")).select("block", "x.pairs", "x.counts")
    totals = stored(found.groupBy("pairs").agg(F.sum("counts").alias("total")), "pair-counts")
    second = F.col("pairs").bitwiseAND(F.lit((1 << _ID_BITS) - 1))
    highest = totals.groupBy(second.alias("second")).agg(F.max("total").alias("highest"))
    marked = totals.withColumn("second", second).join(highest, "second").select("pairs", F.when(F.expr("total = highest"), F.col("total")).otherwise(-F.col("total")).alias("total"))
    own = found.select("block", "pairs").join(marked, "pairs").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("pairs", "total"))).alias("own"))
    return own.select("block", F.col("own.total").alias("counts"))


def align_tokenizers(df: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Align the tokens of each ``text`` under a byte-level tokenizer (file A) and a sentencepiece model (file B).

    Takes ``doc_id`` (integer) and ``text``; other columns are ignored.  Both
    read the text with a blank before it, and special tokens in it as plain
    text.  Two tokens are linked if they share bytes.  A pair of ids counts how
    often the whole corpus links it.

    Returns per row ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups`` (parts
    between common cuts), ``n_links``, ``n_best`` (links whose pair has the
    highest count of its B id), ``count_sum`` (counts of all links) and
    ``groups_sha256`` (digest of the ids in groups, as ``a1,a2|b1;a3|b2,b3``).
    Null and empty texts, and those whose tokens don't give back the text, have
    zeros and an empty digest.  Repeated rows each count.

    Documents are handled in blocks with a bounded number of different words, so
    a block's pairs and counts fit one task however large the corpus is.
    """
    blocks = stored(_aligned_blocks(df, a_file, b_file), "aligned-blocks")
    heads = blocks.where("pairs is not null").drop("pairs", "counts").join(_pair_counts(blocks), "block", "left")
    rows = heads.unionByName(blocks.where("pairs is null").drop("pairs")).repartition("block").sortWithinPartitions("block", F.col("sizes").isNull())
    counted = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros((0, len(counted)), np.int64)
        for batch in batches:
            ids, sums, digests = [], [], []
            for i in range(len(batch)):
                data, sizes = batch.column("data")[i].as_py(), batch.column("sizes")[i]
                if sizes.is_valid:
                    words = _word_sums(np.frombuffer(data, np.int32), sizes.values.to_numpy(), batch.column("counts")[i])
                    continue
                ids.append(batch.column("doc_id")[i].as_py())
                sums.append(words[np.frombuffer(data, np.int32)].sum(axis=0))
                digests.append(batch.column("digest")[i].as_py())
            columns = np.array(sums, np.int64).reshape(-1, len(counted)).T
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, columns), pa.array(digests, pa.string())], ["doc_id", *counted, "groups_sha256"])

    return map_batches(rows, add_up, f"doc_id long, {', '.join(f'{c} long' for c in counted)}, groups_sha256 string")


def _word_sums(own: np.ndarray, sizes: np.ndarray, counts: pa.ListScalar) -> np.ndarray:
    """For each word: tokens of both kinds, groups, links, links with the highest count, and the sum of counts."""
    if not len(own):
        return np.zeros((0, 6), np.int64)
    a, b, count = own & 1 > 0, own & 2 > 0, counts.values.to_numpy()[own >> 2]
    columns = np.stack([a, b, a & b, np.ones(len(own), bool), count > 0, np.abs(count)], axis=1).astype(np.int64)
    return np.add.reduceat(columns, np.cumsum(sizes) - sizes)


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies align in all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
