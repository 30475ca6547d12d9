"""Toxicity scores from boosted trees over a few dense features of the text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from .frames import map_batches, read_table
from .labelled import id_remainder, labelled_sample
from .textbytes import PUNCTUATION, WHITE_SPACE, utf8_bytes, word_hashes

#: Common insults, so that the lexicon is never empty; the labelled documents add their own.
INSULTS = "idiot moron stupid dumb fool loser scum trash garbage worthless pathetic disgusting clown jerk imbecile".split()
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine tu te toi ton ta tes votre vous ti tus usted".split()
#: Digits and signs that stand in for letters.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}

_LETTERS = np.array([ord(LOOKALIKES.get(chr(b), chr(b))) if b < 128 else b for b in range(256)], np.uint8)
_SIGNS = PUNCTUATION & ~WHITE_SPACE
_CAPITALS = np.array([65 <= b <= 90 for b in range(256)])
_ASCII_LETTERS = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
FEATURES = ["lexicon", "lexicon_density", "lexicon_weight", "weight_density", "near_second_person", "second_person", "capitals", "signs", "exclamations", "obfuscated", "log_words"]


def _hashes_of(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    return np.sort(word_hashes(data, np.array([0, len(data)]))[0])


def _deobfuscated(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words with look-alikes read as letters and other signs left out."""
    letters = _LETTERS[data]
    kept = ~_SIGNS[letters]
    return word_hashes(letters[kept], np.append(0, np.cumsum(kept))[ends])


def features(data: np.ndarray, ends: np.ndarray, lexicon: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One row of FEATURES for each text of a batch; ``lexicon`` is sorted."""

    def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values, dtype=float))[bounds])

    def known(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(lexicon, words), len(lexicon) - 1)
        hit = lexicon[at] == words
        return hit, np.where(hit, weights[at], 0.0)

    words, bounds = word_hashes(data, ends, PUNCTUATION)
    hit, weight = known(words)
    hidden_words, hidden_bounds = _deobfuscated(data, ends)
    hidden, hidden_weight = known(hidden_words)
    you = np.isin(words, _YOU)
    near = hit & (np.convolve(you, np.ones(11))[5:-5] > 0) if len(words) else hit
    n = np.maximum(1, np.diff(bounds))
    letters = np.maximum(1, per_text(_ASCII_LETTERS[data], ends))
    size = np.maximum(1, np.diff(ends))
    plain, found = per_text(hit, bounds), per_text(hidden, hidden_bounds)
    hits, total = np.maximum(plain, found), np.maximum(per_text(weight, bounds), per_text(hidden_weight, hidden_bounds))
    columns = [hits, hits / n, total, total / n, per_text(near, bounds) / n, per_text(you, bounds) / n]
    columns += [per_text(_CAPITALS[data], ends) / letters, per_text(_SIGNS[data], ends) / size, per_text(data == 33, ends) / size]
    return np.stack([*columns, np.maximum(0, found - plain) / n, np.log(n)], axis=1)


_YOU = _hashes_of(SECOND_PERSON)


def learn_lexicon(sample: DataFrame, most_words: int = 500, least_odds: float = 1.5) -> tuple[np.ndarray, np.ndarray]:
    """Words far more frequent in toxic documents, with their log-odds, beside the common insults.

    A word counts if its log-odds less two standard errors reach ``least_odds``.
    """

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = word_hashes(*utf8_bytes(batch.column("text")), PUNCTUATION)
            for label, start, end in zip(batch.column("label").to_pylist(), bounds[:-1], bounds[1:]):
                own = np.unique(words[start:end]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.full(len(own), label))], ["word", "label"])

    totals = sample.agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).first()
    toxic, clean = F.sum("label"), F.sum(1 - F.col("label"))
    odds = F.log((toxic + 0.5) / ((totals.toxic or 0) + 1)) - F.log((clean + 0.5) / (totals.n - (totals.toxic or 0) + 1))
    error = F.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    found = map_batches(sample, distinct, "word long, label double").groupBy("word").agg(odds.alias("odds"), error.alias("error"))
    rows = found.where(F.col("odds") - 2 * F.col("error") >= least_odds).orderBy(F.desc("odds"), "word").limit(most_words).collect()
    weights = dict.fromkeys(_hashes_of(INSULTS).tolist(), 2.0) | {r.word % 2**64: r.odds for r in rows}
    words = np.array(sorted(weights), np.uint64)
    return words, np.array([weights[w] for w in words.tolist()])


@dataclass
class BoostedTrees:
    """Gradient-boosted trees for log loss, on features cut at quantiles."""

    rounds: int = 80
    depth: int = 3
    rate: float = 0.15
    penalty: float = 2.0
    base: float = 0.0
    cuts: list[np.ndarray] = field(default_factory=list)
    trees: list[tuple[list[int], list[int], list[float]]] = field(default_factory=list)

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, column, "right") for c, column in zip(self.cuts, x.T)], axis=1)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 64)[1:-1])) for column in x.T]
        binned, share = self._binned(x), np.clip(y.mean(), 0.001, 0.999)
        self.base = float(np.log(share / (1 - share)))
        margin = np.full(len(y), self.base)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-margin))
            self.trees.append(self._grow(binned, p - y, p * (1 - p)))
            margin += self._leaf_values(self.trees[-1], binned)
        return self

    def _grow(self, binned: np.ndarray, gradient: np.ndarray, curvature: np.ndarray) -> tuple[list[int], list[int], list[float]]:
        """A complete tree in heap order: feature and bin of each inner node, value of each leaf."""
        node, features, bins = np.zeros(len(binned), int), [], []
        for level in range(self.depth):
            for own in range(2**level - 1, 2 ** (level + 1) - 1):
                rows, best = np.flatnonzero(node == own), (1e-9, 0, 10**6)
                g, h = gradient[rows], curvature[rows]
                for f in range(binned.shape[1]):
                    size = len(self.cuts[f]) + 1
                    left = [np.cumsum(np.bincount(binned[rows, f], v, size))[:-1] for v in (g, h)]
                    gain = left[0] ** 2 / (left[1] + self.penalty) + (g.sum() - left[0]) ** 2 / (h.sum() - left[1] + self.penalty)
                    gain = np.where((left[1] > 0.5) & (h.sum() - left[1] > 0.5), gain - g.sum() ** 2 / (h.sum() + self.penalty), 0)
                    if len(gain) and gain.max() > best[0]:
                        best = float(gain.max()), f, int(gain.argmax())
                features.append(best[1])
                bins.append(best[2])
                node[rows] = 2 * own + 1 + (binned[rows, best[1]] > best[2])
        leaf = node - (2**self.depth - 1)
        sums = [np.bincount(leaf, v, 2**self.depth) for v in (gradient, curvature)]
        return features, bins, (-self.rate * sums[0] / (sums[1] + self.penalty)).tolist()

    def _leaf_values(self, tree: tuple[list[int], list[int], list[float]], binned: np.ndarray) -> np.ndarray:
        features, bins, values = map(np.array, tree)
        node, rows = np.zeros(len(binned), int), np.arange(len(binned))
        for _ in range(self.depth):
            node = 2 * node + 1 + (binned[rows, features[node]] > bins[node])
        return values[node - (2**self.depth - 1)]

    def margin(self, x: np.ndarray) -> np.ndarray:
        binned = self._binned(x)
        return self.base + sum((self._leaf_values(t, binned) for t in self.trees), np.zeros(len(x)))


def isotonic(margin: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing curve closest to ``y``, by pooling neighbours that violate it."""
    blocks: list[list[float]] = []
    for m, label in sorted(zip(margin.tolist(), y.tolist())):
        blocks.append([m, label, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    # Half a case of each label keeps small blocks away from 0 and 1.
    return np.array([m / n for m, _, n in blocks]), np.array([(s + 0.5 * y.mean()) / (n + 0.5) for _, s, n in blocks])


@dataclass
class ToxicityModel:
    lexicon: np.ndarray
    weights: np.ndarray
    trees: BoostedTrees
    curve: tuple[np.ndarray, np.ndarray]

    def scores(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.interp(self.trees.margin(features(data, ends, self.lexicon, self.weights)), *self.curve)


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Fit on (doc_id, text, label); a quarter of the rows, chosen by a hash, only calibrates.

    Without rows of both labels every score is the share of label 1, or 0.
    """
    lexicon, weights = learn_lexicon(sample)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features(*utf8_bytes(batch.column("text")), lexicon, weights)
            yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("part"), pa.array(list(x), pa.list_(pa.float64()))], ["label", "part", "x"])

    parted = sample.select("text", "label", F.pmod(F.xxhash64("doc_id"), F.lit(4)).alias("part"), "doc_id").orderBy("doc_id").drop("doc_id")
    rows = map_batches(parted, describe, "label double, part long, x array<double>").collect()
    x, y = np.array([r.x for r in rows]).reshape(-1, len(FEATURES)), np.array([r.label for r in rows])
    calibrates = np.array([r.part == 0 for r in rows], bool)
    if len(set(y[calibrates])) < 2 or len(set(y[~calibrates])) < 2:
        share = float(y.mean()) if len(y) else 0.0
        return ToxicityModel(lexicon, weights, BoostedTrees(cuts=[np.zeros(0)] * len(FEATURES)), (np.zeros(1), np.full(1, share)))
    trees = BoostedTrees().fit(x[~calibrates], y[~calibrates])
    return ToxicityModel(lexicon, weights, trees, isotonic(trees.margin(x[calibrates]), y[calibrates]))


def score_toxicity(df: DataFrame, model: ToxicityModel) -> DataFrame:
    """``df`` with the column ``score``, 0 to 1, of the whole text; null texts count as empty.

    A column of that name is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    rest = df.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = shared.value.scores(*utf8_bytes(part.column("text")))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found)], [*part.schema.names, "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema.fields)
    return map_batches(rest, score, f"{schema}, score double")


def _model(documents: DataFrame, labels: DataFrame, rows: int = 8000) -> ToxicityModel:
    return fit_toxicity(labelled_sample(documents, labels, "toxic", id_remainder(4) != 2, rows))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels outside a held-out quarter."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, _model(documents, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", (id_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def without_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without those that score 0.3 or more."""
    model = _model(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).where("score < 0.3").select(docs.columns)
