"""Grouping misspelt words with the form that people usually write.

Two words at one edit from each other share, uncut, one half of the shorter
word: the edit lies in the other half.  So one word contributes its two halves
as chunks, and the other all grams that can equal such a chunk, which an
insertion moves by one place at most.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .frames import map_batches, stored

RUN = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
#: Characters searched at once, and distinct words counted before they are handed on.
_SLICE, _MOST_WORDS = 1 << 20, 500_000


def letter_runs(text: str) -> Iterator[list[str]]:
    """The maximal runs of Latin letters of a text, with only A-Z lowered, in parts of bounded size."""
    at = 0
    while at < len(text):
        end = min(at + _SLICE, len(text))
        if end < len(text) and (run := RUN.match(text, end)):
            end = run.end()
        yield RUN.findall(text[at:end].translate(_LOWER))
        at = end


def word_counts(df: DataFrame, least_length: int = 7) -> DataFrame:
    """How often each word of ``least_length`` characters or more occurs in ``text``: (word, n).  Null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            long = {w: n for w, n in found.items() if len(w) >= least_length}
            return pa.RecordBatch.from_arrays([pa.array(list(long), pa.string()), pa.array(list(long.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                for runs in letter_runs(text.as_py() or ""):
                    found.update(runs)
                if len(found) > _MOST_WORDS:
                    yield counted()
                    found.clear()
        yield counted()

    return map_batches(df.select("text"), count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _chunk_keys(word: Column, size: Column) -> Column:
    """Keys of the two chunks of a word of ``size`` characters, or of the grams of another word in their places.

    Grams of the first half are aligned with the word's start, those of the
    second half with its end.  The half with the edit is itself cut in two, and
    what the edit leaves of it joins the chunk in the key.  That tells words with
    common halves apart.
    """
    half, first, last = (F.floor(size * x / 4).cast("int") for x in (2, 1, 3))
    edited = [(F.lit(0), first), (first, half), (half, last), (last, size)]
    return F.array(*(F.xxhash64(size, F.lit(i), F.left(word, a), F.right(word, size - b)) for i, (a, b) in enumerate(edited)))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words (word, n, near, near_n) that differ by one inserted, deleted or replaced character, both ways round."""
    size = F.char_length("word")
    chunks = words.select("word", "n", F.explode(_chunk_keys(F.col("word"), size)).alias("key"))
    grams = [words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(_chunk_keys(F.col("word"), s)).alias("key")) for s in (size, size - 1)]
    once = F.char_length("near") > F.char_length("word")
    pairs = chunks.join(grams[0].unionAll(grams[1]), "key").where((once | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near") == 1))
    pairs = pairs.select("word", "n", "near", "near_n").distinct()
    return pairs.unionAll(pairs.select("near", "near_n", "word", "n"))


def _followed(forms: DataFrame) -> DataFrame:
    """(word, root) for words with a form: forms followed to the last, each round twice as far."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def spelling_variants(counts: DataFrame, *, least: int = 2, times: int = 10) -> DataFrame:
    """Assign each word to the far more frequent word that it is probably a misspelling of.

    Takes (word, n); other columns are ignored, and repeated words add up.  Words
    with n under ``least`` or null, and null words, are left out.

    Returns per word: ``word``, ``n``, ``n_near`` (words at one edit), ``form``
    (the near word of largest n, of equal ones the first in code-point order, if
    its n is at least ``times`` the word's and larger), ``form_n``, and ``root``, the last
    word that forms lead to, or the word itself.  Upper and lower case differ.
    """
    words = counts.where("word is not null").groupBy("word").agg(F.sum("n").alias("n"))
    words = stored(words.where(F.col("n") >= least), "words")
    first = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), first.alias("first"))
    usual = (-F.col("first.less") >= times * F.col("n")) & (-F.col("first.less") > F.col("n"))
    found = stored(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("first.near")).alias("form"), F.when(usual, -F.col("first.less")).alias("form_n")
        ),
        "spelling-forms",
    )
    roots = _followed(found.where("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def document_spelling_variants(documents: DataFrame) -> DataFrame:
    """Spelling variants among the words of seven letters or more of all texts."""
    return spelling_variants(word_counts(documents)).select("word", "form", "root", "n", "n_near", "form_n")
