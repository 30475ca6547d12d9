"""Packing tokenized documents into training sequences under several limits."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from .frames import map_batches, read_table
from .tokens import word_tokenizer


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most: tokens, pieces of documents, and tokens that bear loss."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


@dataclass
class _Document:
    doc_id: int | None
    ids: np.ndarray
    loss_from: int
    start: int = 0

    def loss(self, length: int) -> int:
        """Loss-bearing tokens among the next ``length``."""
        return max(0, self.start + length - max(self.start, self.loss_from))

    def fitting(self, tokens: int, loss: int) -> int:
        """How many of the next tokens fit."""
        return min(tokens, len(self.ids) - self.start, max(0, self.loss_from - self.start) + loss)


def pack(documents: Iterable[_Document], limits: Limits, pool_size: int = 256) -> Iterator[tuple[int, int, _Document, int, int]]:
    """Yield pieces (sequence, offset, document, start, length) in the order of sequences.

    Vector bin packing: of the pooled documents that fit whole, the one whose
    needs have the largest dot product with the room left goes in.  If none
    fits, or one segment is left, the document with most to give is cut.  The
    last tokens fill sequences whose lengths are powers of two.
    """
    source, pool = iter(documents), []
    full = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    needs = np.zeros((pool_size, 3))

    def refill() -> None:
        while len(pool) < pool_size and (x := next(source, None)) is not None:
            if len(x.ids):
                needs[len(pool)] = len(x.ids), 1, x.loss(len(x.ids))
                pool.append(x)

    sequence, pieces, room = 0, [], full.copy()
    refill()
    while pool:
        own = needs[: len(pool)]
        scores = np.where((own <= room).all(axis=1), (own / full) @ (room / full), -1.0)
        best = int(scores.argmax())
        if scores[best] < 0 or room[1] == 1:
            best = int(own[:, 0].argmax())
        x = pool[best]
        length = x.fitting(int(room[0]), int(room[2]))
        if length:
            pieces.append((x, x.start, length))
            room -= length, 1, x.loss(length)
            x.start += length
        if x.start == len(x.ids):
            pool[best], needs[best] = pool[-1], needs[len(pool) - 1]
            pool.pop()
            refill()
        else:
            needs[best] = len(x.ids) - x.start, 1, x.loss(len(x.ids) - x.start)
        if not length or room[0] == 0 or room[1] == 0:
            yield from _placed(pieces, sequence)
            sequence, pieces, room = sequence + 1, [], full.copy()
    while pieces:
        total = sum(n for _, _, n in pieces)
        size, now = 1 << (total.bit_length() - 1), []
        while size:
            x, start, n = pieces.pop(0)
            now.append((x, start, min(n, size)))
            if n > size:
                pieces.insert(0, (x, start + size, n - size))
            size -= now[-1][2]
        yield from _placed(now, sequence)
        sequence += 1


def _placed(pieces: list[tuple[_Document, int, int]], sequence: int) -> Iterator[tuple[int, int, _Document, int, int]]:
    offset = 0
    for x, start, length in pieces:
        yield sequence, offset, x, start, length
        offset += length


def pack_documents(df: DataFrame, tokenizer_file: str, *, end_id: int = 1, limits: Limits = Limits(), loss_from: str | None = None) -> DataFrame:
    """Tokenize ``text`` and pack all documents into sequences; every token lies in one piece.

    Takes ``doc_id`` (integer) and ``text``; ``loss_from`` may name an integer
    column with the number of leading tokens that bear no loss (null: none).
    Each document ends with ``end_id``.  Null and empty texts are that token.

    Returns one row per piece: ``doc_id``, ``start`` (its document's tokens
    before it), ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Only sequences that reach
    another limit before the token limit need padding.

    Every task packs the documents of its own partition, so nothing is
    shuffled.  Write the result before using it twice.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = df.sparkSession.sparkContext.broadcast(file.read())
    fields = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition.value)

        def documents() -> Iterator[_Document]:
            for batch in batches:
                for doc_id, text, silent in zip(*(batch.column(i) for i in range(3))):
                    ids = tokenizer.encode(text.as_py() or "")
                    yield _Document(doc_id.as_py(), np.append(ids, np.uint32(end_id)), max(0, silent.as_py() or 0))

        base, out = TaskContext.get().partitionId() << 36, []
        for sequence, offset, x, start, length in pack(documents(), limits):
            out.append((x.doc_id, start, length, x.ids[start : start + length].astype("<u4").tobytes(), len(x.ids), base + sequence, offset))
            if len(out) == 2000:
                yield batch_of(out)
                out = []
        yield batch_of(out)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.binary() if f == "ids" else pa.int64() for f in fields]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], fields)

    silent = F.col(loss_from).cast("long") if loss_from else F.lit(0).cast("long")
    chosen = df.select(F.col("doc_id").cast("long"), "text", silent.alias("loss_from"))
    return map_batches(chosen, run, ", ".join(f"`{f}` {'binary' if f == 'ids' else 'long'}" for f in fields))


def _packed(df: DataFrame) -> DataFrame:
    packed = pack_documents(df, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of the documents goes when they are packed into sequences of 2048."""
    return _packed(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same for the documents that earlier steps kept."""
    return _packed(docs)
