"""Spelling variants, tokenizer alignment and learned quality rules."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from data_folders import data_root
from supportlens.llm import quality_rules
from supportlens.llm.alignment import Aligner, align_tokenizers
from supportlens.llm.spelling import near_words, spelling_variants, word_counts
from supportlens.llm.text_statistics import STATISTICS, text_statistics


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[start + (len(a) == len(b)) :] == b[start + 1 :]


def test_words_at_one_edit_equal_brute_force(spark):
    draw = random.Random(11)
    words = sorted({"".join(draw.choice("abé") for _ in range(draw.randrange(9))) for _ in range(700)})
    found = {(r.word, r.near) for r in near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long")).collect()}
    assert found == {(a, b) for a in words for b in words if one_edit(a, b)} and len(found) > 500


def test_forms_lead_to_the_most_usual_spelling(spark):
    rows = [("received", 5000), ("recieved", 3), ("received", 60), ("receivd", 5), ("receivad", 50), ("lonesome", 9), ("once", 1), (None, 7), ("unknown", None)]
    found = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert found["receivd"] == (5, 2, "received", 5060, "received") and found["lonesome"] == (9, 0, None, None, "lonesome")
    assert found["recieved"][2] is None and set(found) == {w for w, n in rows if w and n and n > 1}
    chain = spark.createDataFrame([("aaaaaaa" + "b" * i, 10**i * 2) for i in range(6)], "word string, n long")
    assert {r.root for r in spelling_variants(chain).collect()} == {"aaaaaaabbbbb"}
    ties = spark.createDataFrame([("tasters", 20), ("testers", 20), ("tosters", 2)], "word string, n long")
    assert {r.word: r.form for r in spelling_variants(ties).collect()} == {"tasters": None, "testers": None, "tosters": "tasters"}
    assert {r.word: r.form for r in spelling_variants(ties, times=1).collect()} == {"tasters": None, "testers": None, "tosters": "tasters"}
    assert spelling_variants(ties.limit(0)).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    long = "Überfluß-überfluß THEATRE " * 50_000
    df = spark.createDataFrame([(long, 1), (None, 2), ("", 3), ("theatre's 3rd", 4), ("theatre", 4)], "text string, word int")
    assert {(r.word, r.n) for r in word_counts(df).collect()} == {("Überfluß", 50_000), ("überfluß", 50_000), ("theatre", 50_002)}


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def expected_alignment(texts, a_file, b_file):
    """The same from whole texts, with every token compared by its bytes."""
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        both = Aligner(a.read(), b.read())
    first, second = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    first.encode_special_tokens = True
    linked, rows = Counter(), []
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        if b"".join(both.b_bytes[i] for i in b) != (" " + (text or "")).encode():
            rows.append(None)
            continue
        ends_a, ends_b = np.cumsum([len(both.a_bytes[i]) for i in a]), np.cumsum([len(both.b_bytes[i]) for i in b])
        cuts = np.union1d(ends_a, ends_b)
        own = [(a[i], b[j]) for i, j in zip(np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts))]
        parts, i, j = [], 0, 0
        for cut in np.intersect1d(ends_a, ends_b):
            to_i, to_j = np.searchsorted(ends_a, cut) + 1, np.searchsorted(ends_b, cut) + 1
            parts.append(",".join(map(str, a[i:to_i])) + "|" + ",".join(map(str, b[j:to_j])))
            i, j = to_i, to_j
        linked.update(own)
        rows.append((len(a), len(b), len(parts), own, hashlib.sha256(";".join(parts).encode()).hexdigest()))
    most = Counter()
    for (_, b), n in linked.items():
        most[b] = max(most[b], n)
    for row in rows:
        yield (0, 0, 0, 0, 0, 0, "") if row is None else (*row[:3], len(row[3]), sum(linked[x] == most[x[1]] for x in row[3]), sum(linked[x] for x in row[3]), row[4])


def test_alignment_equals_one_of_whole_texts(spark, vocabularies):
    draw = random.Random(12)
    parts = ["word", " ", "  ", "\n", " \n ", "\t", "é", "日本", "𝔘", "👩‍👩‍👧", "don't", "<0x41>", "<s>", "<|endoftext|>", "1234", "...", " ", "́", "\x1c ", "\r\n", "ﬁ"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(40))) for _ in range(150)]
    texts += [None, "", " ", "a", "a", "a ▁ b", "x" * 3000, " lead", "trail "]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, pairs int")
    found = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(df.repartition(3), *vocabularies).collect()}
    assert found == dict(enumerate(expected_alignment(texts, *vocabularies)))
    assert align_tokenizers(df.limit(0), *vocabularies).count() == 0


def plain_statistics(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_their_definitions(spark):
    draw = random.Random(13)
    parts = ["a", "b", "c", "é#", "日", " ", "\x1c", " ", " ", "\n", "\n", "\t", "|", "$5", "\x0b"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(120))) for _ in range(200)] + ["", None, "x x x x", "\n\n"]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    assert {r.doc_id: tuple(r[c] for c in STATISTICS) for r in text_statistics(df).collect()} == {i: plain_statistics(t) for i, t in enumerate(texts)}


def test_rules_recover_a_planted_concept_in_order(spark):
    draw = random.Random(14)
    rows = []
    for i in range(3000):
        n, symbols, repeats = draw.randrange(60, 900), draw.randrange(60), draw.random() < 0.3
        bad = symbols / n > 0.2 or (repeats and n < 300)
        rows.append((i, n, 5 * n, symbols, 0, n // 2 if repeats else 0, float(not bad)))
    df = spark.createDataFrame(rows, f"doc_id long, {', '.join(f'{c} long' for c in STATISTICS)}, label double")
    rules = quality_rules.learn_rules(df)
    assert 2 <= len(rules.rules) <= 6 and "symbols_per_word >= 0.2" in str(rules)
    assert df.where(rules.drops() != (df.label == 0)).count() < 45
    for sample in (df.limit(0), df.where("label = 1"), df.where("label = 0").limit(1)):
        assert str(quality_rules.learn_rules(sample)) == "otherwise keep"
    assert df.where(quality_rules.DecisionList().drops()).count() == 0


def test_rules_agree_with_held_out_labels(spark):
    folder = str(data_root() / "sf0.1")
    found = quality_rules.document_rules(spark, folder).where(quality_rules.id_remainder(5) == 0).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    long = found.where("not base_failed").selectExpr("avg(cast(kept = (quality = 1) as int)) right", "count(*) n").first()
    assert long.right > 0.98 and long.n > 500
