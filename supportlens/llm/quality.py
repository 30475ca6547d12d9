"""Text quality from a small convolutional network over bytes, in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from .frames import map_batches, read_table
from .labelled import id_remainder, labelled_sample
from .textbytes import utf8_bytes

#: Bytes in a chunk, and how far apart chunks start; chunks overlap by the difference.
CHUNK, STEP = 256, 240
WIDTH, FILTERS = 5, 16


def _chunk_starts(n: int) -> np.ndarray:
    """Starts of overlapping chunks that cover n bytes; the last one ends with the text."""
    return np.minimum(np.arange(0, max(1, n - CHUNK + STEP), STEP), max(0, n - CHUNK))


def _chunks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Chunks as rows; a short text is filled up with the byte 0."""
    if len(data) < CHUNK:
        data = np.append(data, np.zeros(CHUNK - len(data), np.uint8))
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK)[starts]


@dataclass
class ByteNetwork:
    """Learned filters over WIDTH bytes, pooled to their maximum in each chunk.

    ``taps[j, b]`` is what byte b at place j adds to every filter.  A document
    is the mean and the maximum of its chunks' pooled values, combined into
    one probability.
    """

    taps: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def start(cls, share: float) -> ByteNetwork:
        draws = np.random.default_rng(3)
        taps = draws.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        weights = draws.normal(0, 0.1, 2 * FILTERS).astype(np.float32)
        return cls(taps, np.zeros(FILTERS, np.float32), weights, np.full(1, np.log(share / (1 - share)), np.float32))

    def pooled(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per chunk the largest value of each filter, not below 0, and where it is."""
        most, places = [], []
        for i in range(0, len(chunks), 512):
            values = self._filtered(chunks[i : i + 512])
            places.append(values.argmax(axis=1))
            most.append(np.take_along_axis(values, places[-1][:, None], axis=1)[:, 0])
        return np.maximum(np.concatenate(most) + self.bias, 0), np.concatenate(places)

    def probability(self, data: np.ndarray) -> float:
        """Of label 1 for one text of any length, in blocks of chunks."""
        starts = _chunk_starts(len(data))
        total, most = np.zeros(FILTERS), np.zeros(FILTERS)
        for i in range(0, len(starts), 64):
            values = np.maximum(self._filtered(_chunks(data, starts[i : i + 64])).max(axis=1) + self.bias, 0)
            total += values.sum(axis=0)
            most = np.maximum(most, values.max(axis=0))
        z = np.concatenate([total / len(starts), most]) @ self.weights + self.offset[0]
        return float(1 / (1 + np.exp(-z)))

    def _filtered(self, chunks: np.ndarray) -> np.ndarray:
        n = chunks.shape[1] - WIDTH + 1
        values = self.taps[0][chunks[:, :n]]
        for j in range(1, WIDTH):
            values += self.taps[j][chunks[:, j : j + n]]
        return values

    def fit(self, chunks: np.ndarray, bounds: np.ndarray, y: np.ndarray, epochs: int = 6, rate: float = 0.01, batch: int = 32) -> ByteNetwork:
        """Adam on log loss; ``bounds`` are the n + 1 chunk offsets of the documents."""
        draws, parameters = np.random.default_rng(4), [self.taps, self.bias, self.weights, self.offset]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        step = 0
        for epoch in range(epochs):
            order = draws.permutation(len(y))
            for at in range(0, len(order), batch):
                step += 1
                gradients = self._gradients(chunks, bounds, y, order[at : at + batch])
                now = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                for p, g, (m, v) in zip(parameters, gradients, moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= now * m / (np.sqrt(v) + 1e-7)
        return self

    def _gradients(self, chunks: np.ndarray, bounds: np.ndarray, y: np.ndarray, documents: np.ndarray) -> list[np.ndarray]:
        counts = bounds[documents + 1] - bounds[documents]
        first = np.append(0, np.cumsum(counts))[:-1]
        own = chunks[np.concatenate([np.arange(bounds[d], bounds[d + 1]) for d in documents])]
        values, place = self.pooled(own)
        x = np.concatenate([np.add.reduceat(values, first) / counts[:, None], np.maximum.reduceat(values, first)], axis=1)
        error = (1 / (1 + np.exp(-(x @ self.weights + self.offset[0]))) - y[documents]) / len(documents)
        of = np.repeat(np.arange(len(documents)), counts)
        back = error[of, None] * (self.weights[:FILTERS] / counts[of, None] + self.weights[FILTERS:] * (values == x[of, FILTERS:]))
        back = np.where(values > 0, back, 0)
        taps = np.zeros_like(self.taps)
        for j in range(WIDTH):
            seen = np.take_along_axis(own, place + j, axis=1)
            np.add.at(taps[j], (seen, np.arange(FILTERS)[None]), back)
        return [taps + 1e-5 * self.taps, back.sum(axis=0), x.T @ error + 1e-4 * self.weights, error.sum(keepdims=True)]


def fit_quality(sample: DataFrame, most_bytes: int = 1 << 27) -> ByteNetwork:
    """Fit on (doc_id, text, label), with all chunks of each text, as in scoring.

    Training holds its texts in memory.  If they have more than ``most_bytes``
    together, it takes a share of the texts, chosen by a hash of ``doc_id``,
    and never parts of them.
    With labels of one kind only, or none, all scores stay near their share.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = utf8_bytes(batch.column("text"))
            out = []
            for start, end in zip(ends[:-1], ends[1:]):
                out.append(_chunks(data[start:end], _chunk_starts(end - start)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), batch.column("label"), pa.array(out, pa.binary())], ["doc_id", "label", "chunks"])

    size = sample.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > most_bytes:
        sample = sample.where(F.pmod(F.xxhash64(F.lit(6), "doc_id"), F.lit(10_000)) < 10_000 * most_bytes // size)
    rows = sorted(map_batches(sample, cut, "doc_id long, label double, chunks binary").collect(), key=lambda r: (r.doc_id, r.chunks))
    y = np.array([r.label for r in rows], np.float32)
    network = ByteNetwork.start(float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)))
    if len(set(y.tolist())) < 2:
        return network
    chunks = np.frombuffer(b"".join(r.chunks for r in rows), np.uint8).reshape(-1, CHUNK)
    return network.fit(chunks, np.append(0, np.cumsum([len(r.chunks) // CHUNK for r in rows])), y)


def score_quality(df: DataFrame, network: ByteNetwork) -> DataFrame:
    """``df`` with the column ``score``, the probability of label 1 for the whole text.

    Null texts count as empty.  A column of that name is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(network)
    rest = df.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = utf8_bytes(batch.column("text"))
            found = [shared.value.probability(data[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], [*batch.schema.names, "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema.fields)
    return map_batches(rest, score, f"{schema}, score double")


def document_quality(spark: SparkSession, data_dir: str, training_rows: int = 3000, training_bytes: int = 1 << 27) -> DataFrame:
    """Quality of all documents, learned from the labels outside a held-out fifth.

    ``training_rows`` and ``training_bytes`` bound the labelled texts that the network is fitted on.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    sample = labelled_sample(documents, read_table(spark, data_dir, "labels"), "quality", id_remainder(5) != 0, training_rows)
    scored = score_quality(documents, fit_quality(sample, training_bytes))
    return scored.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
