"""Near duplicates, repeated passages and benchmark passages against brute force."""

import random
import re

import numpy as np
import pytest

from supportlens.llm.decontamination import contaminated, tiles, without_benchmark_passages
from supportlens.llm.frames import _start, kept
from supportlens.llm.near_duplicates import _full_sets, _links_in_groups, _unsettled_families, near_duplicates, without_near_duplicates
from supportlens.llm.repeated_passages import documents_without_repeats, remove_repeated_passages, with_repeats_cut
from supportlens.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, component_id string"


def texts(seed, n=90):
    """Random word sequences (made up for the test) with edited copies, exact copies and odd rows."""
    draw = random.Random(seed)
    out = []
    for _ in range(n):
        kind = draw.random()
        if out and kind < 0.55:
            words = draw.choice(out).split(" ")
            for _ in range(draw.randrange(6)):
                words[draw.randrange(len(words))] = draw.choice("abcdefgh")
        else:
            words = [draw.choice(["ab", "Cd", "é", "x.", "f", "gg", "\tq", "z"]) + str(draw.randrange(40)) for _ in range(draw.randrange(1, 80))]
        out.append(" ".join(words))
    return [*out, "", " \n\t", None, "one", "ONE", out[0], out[0]]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "clash") for i, t in enumerate(rows)], SCHEMA)


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicate_groups_equal_brute_force(spark, width):
    rows = texts(width)
    sets = [shingles(t, width) for t in rows]
    label = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(frame(spark, rows), width=width).collect()}
    assert got == {i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)}


def test_buckets_of_unlike_texts_make_no_family(spark):
    draw = random.Random(4)
    rows = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(60)) for _ in range(40)]  # made up for the test
    rows.append(rows[0] + " more")
    entries = spark.createDataFrame([(i, key) for i in range(len(rows)) for key in (i, i + 1)] + [(0, -1), (40, -1)], "id long, key long")
    known = spark.createDataFrame([], "id long, component long")
    found = _unsettled_families(entries, known, _full_sets(frame(spark, rows), 2), 80)
    assert sorted(map(tuple, found.collect())) == [(0, 0), (40, 0)]


def test_blocks_of_a_large_group_return_few_links(spark):
    members = spark.createDataFrame([(i, 1) for i in range(400)], "id long, group long")
    values = spark.createDataFrame([(i, [i % 3]) for i in range(400)], "id long, value array<long>")

    def equal(own):
        return np.concatenate(own)[:, None] == np.concatenate(own)

    links = _links_in_groups(members, values, equal, 20)
    assert {(r.id, r.component) for r in connected_components(links).collect()} == {(i, i % 3) for i in range(400)}
    # One for each member and, where two of the 20 blocks meet, one for each kind of value.
    assert links.count() <= 400 + 3 * 190


def test_what_a_process_keeps_goes_when_it_starts_another_function():
    _start("one")
    first = kept("words", dict)
    _start("one")
    assert kept("words", dict) is first
    _start("two")
    assert kept("words", dict) is not first


def test_near_duplicates_of_no_rows_and_of_rows_without_id(spark):
    assert near_duplicates(frame(spark, [])).count() == 0
    df = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "a b c")], "doc_id long, text string")
    assert {(r.doc_id, r.kept) for r in near_duplicates(df, width=2).collect()} == {(None, True), (4, True)}
    assert [r.doc_id for r in without_near_duplicates(spark, df, "").collect()] == [4]


def test_repeated_rows_leave_one_whole_copy(spark):
    draw = random.Random(6)
    first, second, third, fourth = (" ".join(f"w{draw.randrange(10**6)}" for _ in range(90)) for _ in range(4))  # made up for the test
    rows = [(1, first), (1, first), (None, second), (None, second), (2, second), (3, third), (3, fourth), (4, third + " more"), (5, ""), (5, ""), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = with_repeats_cut(spark, without_near_duplicates(spark, df, ""), "").collect()
    want = [(1, first), (2, second), (3, third), (3, fourth), (5, ""), (5, ""), (None, "")]
    assert sorted(((r.doc_id, r.text) for r in found), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("large_group", [50_000, 2])
def test_repeated_bytes_equal_brute_force(spark, large_group):
    draw = random.Random(8)
    passage = "".join(draw.choice("abcdé ") for _ in range(300))
    rows = ["".join(draw.choice("xyz ") for _ in range(draw.randrange(200))) + passage[draw.randrange(80) : 150 + draw.randrange(150)] for _ in range(40)]
    rows += [passage, passage * 2, "a" * 300, "", None, "short", "short"]
    length, data = 64, [(t or "").encode() for t in rows]
    seen = {}
    for i, text in enumerate(data):
        for at in range(len(text) - length + 1):
            seen.setdefault(text[at : at + length], []).append((i, at))
    gone = [bytearray(len(t)) for t in data]
    for places in seen.values():
        for i, at in places if len(places) > 1 else ():
            gone[i][at : at + length] = b"\1" * length
    want = {i: (len(t), sum(g), len(re.findall(b"\1+", bytes(g))), bytes(b for b, x in zip(t, g) if not x)) for i, (t, g) in enumerate(zip(data, gone))}
    found = remove_repeated_passages(frame(spark, rows), length=length, large_group=large_group).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == want


def test_texts_without_repeats_can_be_read(spark, tmp_path):
    df = frame(spark, ["one " + "é" * 300, "two " + "é" * 300, "stays é", None])
    df.write.parquet(f"{tmp_path}/documents.parquet")
    assert {(r.doc_id, r.text) for r in documents_without_repeats(spark, str(tmp_path)).collect()} == {(0, "one"), (1, "two"), (2, "stays é"), (3, "")}


def test_cut_texts_keep_their_columns(spark):
    df = frame(spark, ["é" * 300, "é" * 300, "stays", None])
    out = with_repeats_cut(spark, df, "")
    assert out.columns == df.columns and {(r.doc_id, r.text) for r in out.collect()} == {(2, "stays"), (3, "")}


def test_repeats_of_over_fifty_short_words_are_cut(spark):
    draw = random.Random(5)
    passage, phrase = (" ".join(draw.choice("abcdefgh") for _ in range(n)) for n in (51, 45))  # made up for the test
    phrase += " longerwords" * 3
    df = frame(spark, [f"One {passage} end", f"Two {passage} stop", f"Three {phrase} end", f"Four {phrase} stop"])
    found = {r.doc_id: r.text for r in with_repeats_cut(spark, df, "").collect()}
    assert found == {0: "One end", 1: "Two stop", 2: f"Three {phrase} end", 3: f"Four {phrase} stop"}


def test_tiling_finds_moved_parts():
    item = np.arange(1, 31, dtype=np.uint64)
    text = np.concatenate([item[15:], np.array([99], np.uint64), item[:15]])
    assert sorted(tiles(item, text, 5)) == [(0, 16, 15), (15, 0, 15)]
    assert tiles(item, item[::-1].copy(), 5) == [] and tiles(item[:3], item, 5) == []


def common_runs(item, text, free_item, free_text):
    """(length, start, start) of every run of free words that both sequences share, the plain way."""
    for i in range(len(item)):
        for j in range(len(text)):
            n = 0
            while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and free_item[i + n] and free_text[j + n]:
                n += 1
            yield n, i, j


def test_tiling_takes_the_longest_run_and_leaves_none():
    draw = np.random.default_rng(10)
    for _ in range(60):
        item, text = (draw.integers(1, 5, n).astype(np.uint64) for n in draw.integers(0, 40, 2))
        found = tiles(item, text, 4)
        free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
        longest = max((n for n, _, _ in common_runs(item, text, free_item, free_text)), default=0)
        assert max((n for _, _, n in found), default=0) == (longest if longest >= 4 else 0)
        for i, j, n in found:
            assert (item[i : i + n] == text[j : j + n]).all() and free_item[i : i + n].all() and free_text[j : j + n].all()
            free_item[i : i + n] = free_text[j : j + n] = False
        assert all(n < 4 for n, _, _ in common_runs(item, text, free_item, free_text))


def test_contaminated_rows_go_whatever_their_ids(spark, tmp_path):
    item = " ".join(f"w{i}" for i in range(40))  # made up for the test
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    df = spark.createDataFrame([(None, item), (1, item), (1, "clean"), (None, "clean too"), (2, None)], "doc_id long, text string")
    assert {(r.doc_id, r.text) for r in without_benchmark_passages(spark, df, str(tmp_path)).collect()} == {(1, "clean"), (None, "clean too"), (2, None)}


def test_benchmark_passages_are_found_whole_or_reordered(spark):
    words = [f"w{i}" for i in range(60)]  # made up for the test
    item, other = " ".join(words[:40]), " ".join(f"v{i}" for i in range(40))
    rows = [f"before {item} after", f"{' '.join(words[20:40])} between {' '.join(words[:20])}", item.upper(), " ".join(words[:8]), other[:50], "", None]
    benchmark = spark.createDataFrame([(7, item), (8, other), (9, ""), (10, None), (11, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.coverage) for r in contaminated(frame(spark, rows), benchmark).collect()}
    assert found == {(0, 7, 1.0), (1, 7, 1.0), (2, 7, 1.0)}
    assert contaminated(frame(spark, []), benchmark).count() == 0 and contaminated(frame(spark, rows), benchmark.limit(0)).count() == 0


def test_repetitive_benchmark_items_are_found(spark):
    item = "row row row your boat " * 10
    found = contaminated(frame(spark, [f"before {item} after", "row row row your boat"]), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [(r.doc_id, r.covered_words) for r in found.collect()] == [(0, 50)]
