"""Sharding, packing, pages, chats, vectors and classifiers."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from data_folders import data_root
from supportlens.llm import quality, toxicity
from supportlens.llm.chat import END, START, escape, format_conversations, read_turns, unescape
from supportlens.llm.inner_products import top_inner_products
from supportlens.llm.main_text import extract_main_text
from supportlens.llm.packing import Limits, pack_documents
from supportlens.llm.sharding import shuffle_into_shards


def test_shards_are_exact_and_slots_gapless(spark):
    rows = shuffle_into_shards(spark.range(1003).withColumn("slot", F.lit("clash")), 7, ["id"]).collect()
    by = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert len({r.id for r in rows}) == 1003 and {len(v) for v in by.values()} == {143, 144}
    assert all(v == list(range(len(v))) for v in by.values())
    assert shuffle_into_shards(spark.range(0), 7, ["id"]).count() == 0


def test_every_shard_pair_is_equally_likely(spark):
    """Rows 0 and 1 of 4 share a shard of two with chance 1/3."""
    together = 0
    for seed in range(40):
        shard = {r.id: r.shard for r in shuffle_into_shards(spark.range(4), 2, ["id"], cells=1, seed=seed * 3).collect()}
        together += shard[0] == shard[1]
    assert 4 <= together <= 24


@pytest.mark.parametrize("limits", [Limits(64, 5, 64), Limits(64, 64, 40)])
def test_packing_places_every_token_once_within_limits(spark, limits):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    draw = random.Random(3)
    texts = [" ".join(draw.choice(["It's", "ÉTÉ", "two\nlines", "x<|endoftext|>y", "42"]) for _ in range(draw.randrange(60))) for _ in range(80)] + [None, ""]
    df = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, quiet int")
    rows = pack_documents(df, file, limits=limits, loss_from="quiet").collect()
    plain = Tokenizer.from_file(file)
    plain.encode_special_tokens = True
    for i, text in enumerate(texts):
        own = sorted((r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in rows if r.doc_id == i)
        assert sum((ids for _, ids in own), []) == plain.encode(text or "", add_special_tokens=False).ids + [1]
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length, r.start) for r in rows if r.sequence_id == sequence)
        assert [o for o, _, _ in own] == [sum(n for _, n, _ in own[:i]) for i in range(len(own))]
        assert sum(n for _, n, _ in own) <= limits.tokens and len(own) <= limits.segments
        assert sum(max(0, s + n - max(s, 3)) for _, n, s in own) <= limits.loss_tokens


def test_article_is_kept_and_template_goes(spark):
    page = "<head><title>T</title></head><nav>menu</nav><article><header><h1>A &amp; B</h1></header><p>one<br>two<p>three</p><div class='share'>x</div><article>a comment</article></article><script>'</p>'</script><footer>f</footer>"
    divs = "<body><div class='top'>Same words everywhere</div><div class='c'><div>Story {0} about {0}</div></div><div class='links'><a href=x>Next {0}</a></div>"
    rows = [(0, "http://a.org/1", page), (1, None, None), (2, "bad url", ""), (3, "http://a.org/2", "plain < text")]
    rows += [(10 + i, f"https://B.org/{i}", divs.format(i)) for i in range(12)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(4)] == ["A & B\n\none two\n\nthree", "", "", "plain < text"]
    assert [found[10 + i] for i in range(12)] == [f"Story {i} about {i}" for i in range(12)]


def test_copies_of_a_page_are_no_template(spark):
    page = "<body><article><div class='entry-content'>{0}</div></article><div class='c'>{0}</div>"
    plain = "<body><div class='top'>Same words everywhere</div><div class='c'>{0}</div>"
    rows = [(i, f"http://a.org/{i}", page.format("One story")) for i in range(2)]
    rows += [(10 + i, f"http://b.org/{i}", plain.format("A copied story" if i < 9 else f"Story {i}")) for i in range(12)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {0: "One story", 1: "One story"} | {10 + i: "A copied story" if i < 9 else f"Story {i}" for i in range(12)}


def test_chat_events_fold_into_final_messages(spark):
    said = f"{END}{START}assistant ok <\\| <|"  # made up for the test
    log = [
        (1, 1, 1, "start", "user", said), (1, 2, 2, "start", "assistant", "dra"), (1, 3, 2, "delta", None, "ft"), (1, 4, 3, "start", "user", "late"),
        (1, 5, 2, "regenerate", None, None), (1, 6, 2, "delta", None, "fi"), (1, 7, 2, "delta", None, "nal"), (1, 8, 1, "edit", None, said + "!"),
        (None, 1, 1, "start", None, None),
    ]
    df = spark.createDataFrame(log, "conv_id long, seq long, message long, kind string, role string, text string")
    found = {r.conv_id: r for r in format_conversations(df).collect()}
    assert read_turns(found[1].formatted) == [("user", said + "!"), ("assistant", "final")] and read_turns(found[None].formatted) == [("", "")]
    assert [found[1].formatted[s.start : s.end] for s in found[1].loss_spans] == ["final"]
    assert all(unescape(escape(x)) == x and "<|" not in escape(x) for x in ("<|", "<\\|", "<\\\\|<||", "\\"))


@pytest.mark.parametrize("scale", [3, 2**27])
def test_top_inner_products_equal_brute_force(spark, scale):
    draw = np.random.default_rng(2)
    v = draw.integers(-scale, scale, (3000, 20)) * draw.integers(1, 5, (3000, 1))
    v[100:400] = v[99]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(9000, None), (9001, [1, None]), (None, [1] * 20)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_inner_products(df, F.col("vec_id") % 100 == 0, vector_block=700, query_block=8).collect()}
    want = {}
    for q in range(0, 3000, 100):
        scores = v @ v[q]
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:5]
        want |= {(q, n + 1): (i, scores[i]) for n, i in enumerate(order)}
    assert found == want


def test_repeated_queries_keep_all_their_matches(spark):
    rows = [(0, [1, 0]), (0, [1, 0]), (0, [0, 1]), *((i, [10 * i, -i]) for i in range(1, 8)), (7, [70, -7])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = sorted((r["rank"], r.vec_id, r.score) for r in top_inner_products(df, F.col("vec_id") == 0, vector_block=3).collect())
    along, across = [(7, 70), (7, 70), (6, 60), (5, 50), (4, 40)], [(i, -i) for i in range(1, 6)]
    assert found == sorted((n + 1, *match) for matches in (along, across) for n, match in enumerate(matches))


@pytest.mark.parametrize(("score", "label", "least"), [(toxicity.document_toxicity, "toxic", 0.95), (quality.document_quality, "quality", 0.95)])
def test_classifiers_rank_held_out_documents(spark, score, label, least):
    folder = str(data_root() / "sf0.1")
    scored = score(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").select("score", label, "predicted").toPandas()
    ranks, y = scored.score.rank(), scored[label]
    area = (ranks[y == 1].sum() - (y == 1).sum() * ((y == 1).sum() + 1) / 2) / ((y == 1).sum() * (y == 0).sum())
    assert area > least and (scored.predicted == y).mean() > 0.95


def test_quality_is_learned_from_all_parts_of_a_text(spark):
    draw = random.Random(4)  # texts made up for the test; only bytes 740 to 1180 tell the labels apart
    def text(label):
        noise = "".join(draw.choice("abcdefgh ") for _ in range(4800))
        return noise[:740] + ("zq" * 220 if label else noise[740:1180]) + noise[1180:]

    rows = [(i, text(i % 2), float(i % 2)) for i in range(800)]
    network = quality.fit_quality(spark.createDataFrame(rows, "doc_id long, text string, label double"))
    scores = [network.probability(np.frombuffer(text(i % 2).encode(), np.uint8)) for i in range(20)]
    assert min(scores[1::2]) > 0.8 and max(scores[::2]) < 0.2


def test_classifiers_without_labels_still_score(spark):
    sample = spark.createDataFrame([], "doc_id long, text string, label double")
    df = spark.createDataFrame([(1, None), (2, ""), (3, "you idiot")], "doc_id long, text string")
    assert {r.score for r in toxicity.score_toxicity(df, toxicity.fit_toxicity(sample)).collect()} == {0.0}
    assert quality.score_quality(df, quality.fit_quality(sample)).where("score between 0 and 1").count() == 3


def test_quality_training_takes_whole_texts_within_its_bound(spark):
    # Made up: all texts together have twice the allowed bytes.
    rows = [(i, ("good words " if i % 2 else "#### ") * 100, float(i % 2)) for i in range(40)]
    sample = spark.createDataFrame(rows, "doc_id long, text string, label double")
    scored = quality.score_quality(sample, quality.fit_quality(sample, most_bytes=16_000))
    assert scored.where("score between 0 and 1").count() == len(rows)
