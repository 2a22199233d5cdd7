"""Near duplicates, repeated passages and benchmark overlap against brute force."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimledger.llm import contamination, near_duplicates, repeated_passages
from claimledger.llm.words import SPACED_FOLDED, blocks

LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def components(sets):
    """Smallest linked id per document, by comparing every pair."""
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            common = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common) and common:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


def shingles(text):
    words = SPACED.findall((text or "").translate(LOWER))
    return {tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


@pytest.mark.parametrize("group_shingles", [near_duplicates.GROUP_SHINGLES, 300])
def test_near_duplicates(docs, texts, group_shingles):
    sets = {i: shingles(t) for i, t in texts}
    expected = components(sets)
    rows = near_duplicates.near_duplicates(docs, group_shingles=group_shingles).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), expected[i], expected[i] == i) for i in sets}
    assert len(rows) == len(texts)


def test_near_duplicates_keep_other_columns_and_rows_without_id(spark, docs):
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    odd = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (None, "d e"), (5, None)], "doc_id long, text string")
    assert sorted(r.text or "" for r in near_duplicates.drop_near_duplicates(odd).collect() if r.doc_id) == ["", "a b c"]


def test_pipeline_keeps_documents_that_share_few_runs_of_five_words(spark):
    words = [f"w{i}" for i in range(200)]
    spread = [f"x{i}" if i % 20 == 10 else w for i, w in enumerate(words)]  # 0.82 in runs of two, 0.6 in runs of five
    once = words[:100] + ["x"] + words[101:]
    docs = spark.createDataFrame(
        [(1, " ".join(words)), (2, " ".join(spread)), (3, " ".join(once)), (4, "a b c"), (5, "a b c"), (6, "a b d")],
        "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.near_dedup(spark, docs, "").collect()} == {1, 2, 4, 6}
    assert {r.doc_id for r in near_duplicates.drop_near_duplicates(docs, shingle_words=2).collect()} == {1, 4, 6}


def test_texts_without_words_have_no_shingles():
    column = pa.array([None, " \n", "a b c", "d"])
    sizes = [len(s) for block in blocks(column, SPACED_FOLDED) for s in near_duplicates.shingle_sets(block)]
    assert sizes == [0, 0, 2, 1]


def test_dense_group_of_near_copies_is_joined_whatever_its_size():
    rng = np.random.default_rng(2)
    path = np.zeros(400, dtype=np.int64)
    sketch = np.zeros((400, 2), dtype=np.uint64)
    sketch[200:] = np.uint64(2**64 - 1)  # two groups whose sketches differ in every bit
    order = rng.permutation(400)
    label = near_duplicates._meetings(path, path, sketch[order], 20)
    assert len(set(label)) == 2


def test_repeated_passages(docs, texts):
    words = {i: SPACED.findall(t or "") for i, t in texts}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k:k + 50]), i)
    expected = {}
    for i, w in words.items():
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for j in range(k, k + 50)}
        if gone:
            expected[i] = (len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    found = repeated_passages.repeated_passages(docs).filter("n_removed > 0").collect()
    assert {r.doc_id: (r.n_removed, r.kept_text) for r in found} == expected
    cut = {r.doc_id: r.text for r in repeated_passages.remove_repeats(docs).collect()}
    assert cut == {i: expected[i][1] if i in expected else t for i, t in texts}


def overlap(text, items, size=13):
    words = ALPHANUMERIC.findall((text or "").translate(LOWER))
    hit, found = set(), set()
    for item, t in items:
        w = ALPHANUMERIC.findall((t or "").translate(LOWER))
        n = min(size, len(w))
        windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()
        for i in range(len(words) - n + 1 if w else 0):
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(item)
    return len(words), len(hit), sorted(i for i in found if i is not None)


@pytest.mark.parametrize("part_bytes", [contamination.PART_BYTES, 500])
def test_benchmark_overlap(spark, docs, texts, part_bytes):
    by_id = dict(texts)
    long_ones = [t for t in by_id.values() if t and 60 < len(t.split()) < 500]
    items = [(i, " ".join(t.split()[i:i + 20 + i])) for i, t in enumerate(long_ones[:12])]
    items += [(50, items[0][1]), (51, None), (52, ""), (53, "the"), (54, "two words"), (None, "one"), (0, items[0][1]),
              (55, "the " * 30), (56, long_ones[1] + " and then " + long_ones[2])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_passages(docs, benchmark, part_bytes=part_bytes)
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found.collect()} == {
        i: overlap(t, items) for i, t in texts}
    clean = {r.doc_id for r in contamination.decontaminate(docs, benchmark).collect()}
    assert clean == {i for i, t in texts if not (lambda n, h, _: h > 0 and 20 * h >= n)(*overlap(t, items))}


def test_longest_match_is_located(spark):
    words = [f"w{i}" for i in range(60)]
    text = "before " + " ".join(words[5:45]) + " after"
    rows = contamination.find_passages(
        spark.createDataFrame([(1, text)], "doc_id long, text string"),
        spark.createDataFrame([(9, " ".join(words))], "item_id long, text string"),
    ).collect()
    assert [tuple(p) for p in rows[0].passages] == [(1, 9, 5, 40)]


def test_longest_match_among_items_that_begin_alike(spark):
    words = [f"w{i}" for i in range(60)]
    items = [(1, " ".join(words[:20] + ["other"] * 20)), (2, " ".join(words)), (3, " ".join(words[:30])), (4, None), (5, "")]
    texts = [(1, " ".join(words)), (2, " ".join(words[:50])), (3, " ".join(words[:19] + words[:14]))]
    found = contamination.find_passages(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    passages = {r.doc_id: [tuple(p) for p in r.passages] for r in found.collect()}
    assert passages[1] == [(0, 2, 0, 60)]
    assert passages[2] == [(0, 2, 0, 50)]
    assert [(at, word, n) for at, _, word, n in passages[3]] == [(0, 0, 19), (19, 0, 14)]


def longest_runs(text, items, size=13):
    """Maximal runs of ``size`` or more words that the text shares with an item, by trying every place."""
    words = ALPHANUMERIC.findall((text or "").translate(LOWER))
    others = [ALPHANUMERIC.findall((t or "").translate(LOWER)) for _, t in items]
    runs, reach = [], 0
    for i in range(len(words)):
        best = 0
        for other in others:
            for j in range(len(other)):
                n = 0
                while i + n < len(words) and j + n < len(other) and words[i + n] == other[j + n]:
                    n += 1
                best = max(best, n)
        if best >= size and i + best > reach:
            runs.append((i, best))
            reach = i + best
    return runs


def test_longest_matches_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    draw = lambda n: " ".join(rng.choice(["a", "b"], n, p=[0.9, 0.1]))
    items = [(i, draw(40)) for i in range(6)]
    texts = [(i, draw(int(rng.integers(0, 90)))) for i in range(25)]
    found = contamination.find_passages(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    of_item = dict(items)
    for row in found.collect():
        assert [(p.doc_word, p.n_words) for p in row.passages] == longest_runs(row.text, items)
        for p in row.passages:
            there = of_item[p.item_id].split()[p.item_word:p.item_word + p.n_words]
            assert there == row.text.split()[p.doc_word:p.doc_word + p.n_words]


def test_automaton_finds_all_places_of_a_phrase_known_from_one():
    column = pa.array(["a b c x a b c", "y a b c", None, "a b"])
    block = next(blocks(column, SPACED_FOLDED))
    assert sorted(repeated_passages.locate(block, np.array([4]), 3).tolist()) == [0, 4, 8]


def test_repeats_in_tables_with_clashing_names(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, passage, "x", 1, 2), (2, passage + " end", "y", 3, 4), (2, "other", "z", 5, 6)],
                                 "doc_id long, text string, place string, _n int, phrases int")
    cut = repeated_passages.remove_repeats(docs).collect()
    assert {(r.doc_id, r.place, r["_n"], r.text, r.n_removed) for r in cut} == {
        (1, "x", 1, passage, 0), (2, "y", 3, "end", 60), (2, "z", 5, "other", 0)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = none.select(F.col("doc_id").alias("item_id"), "text")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
    assert contamination.find_passages(none, items).count() == 0
