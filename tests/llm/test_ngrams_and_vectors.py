"""N-gram join, vector codes and whitening against plain brute-force versions."""

import hashlib
import math
import random
import re

import numpy as np
import pytest

from claimledger.llm import ngram_join, queries, vector_codes, whitening

LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def smallest_linked(sets):
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


@pytest.mark.parametrize("part_shingles", [ngram_join.PART_SHINGLES, 400])
def test_ngram_join(spark, docs, texts, part_shingles):
    rng = random.Random(4)
    near = [f"w{i}" for i in range(90)]
    chain = [(1000 + i, " ".join(near[i:i + 80])) for i in range(8)]  # each links with the next ones only
    group = []
    for i in range(60):
        words = list(near)
        words[rng.randrange(90)] = f"x{i}"
        group.append((2000 + i, " ".join(words)))
    more = spark.createDataFrame(chain + group, "doc_id long, text string")
    sets = {i: shingles(t) for i, t in texts + chain + group}
    rows = ngram_join.join_by_ngrams(docs.select("doc_id", "text").union(more), part_shingles=part_shingles).collect()
    expected = smallest_linked(sets)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == [(i, len(sets[i]), expected[i]) for i in sorted(sets)]


def test_ngram_join_odd_rows(spark):
    schema = "doc_id long, text string, row string, component string"
    rows = [(5, "a b c d"), (5, "a b c d"), (None, "A b  c d"), (None, "z"), (3, "q r s t"), (3, "a b c d"), (7, None), (8, " ")]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], schema)
    found = ngram_join.join_by_ngrams(df).collect()
    assert sorted(((r.doc_id or -1), r.n_shingles, r.component_id or -1) for r in found) == [
        (-1, 1, -1), (-1, 2, 3), (3, 2, 3), (3, 2, 3), (5, 2, 3), (5, 2, 3), (7, 0, 7), (8, 0, 8)]
    assert ngram_join.join_by_ngrams(df.limit(0)).collect() == []


@pytest.mark.parametrize("dense", [ngram_join.DENSE, 20])
def test_divide_skip_counts_every_number(monkeypatch, dense):
    monkeypatch.setattr(ngram_join, "DENSE", dense)
    rng = random.Random(8)
    for _ in range(300):
        lists = [np.array(sorted(rng.sample(range(30), rng.randrange(1, 30)))) for _ in range(rng.randrange(1, 12))]
        least = rng.randrange(1, 12)
        counts = {n: sum(n in numbers for numbers in lists) for n in range(30)}
        expected = {n: c for n, c in counts.items() if c >= least}
        assert ngram_join.divide_skip(lists, least) == expected
        assert ngram_join.merge_skip(lists, least).keys() == expected.keys()


def embeddings(spark, rows):
    schema = "vec_id long, embedding array<float>, label int, vector string"
    return spark.createDataFrame([(i, v, label, "x") for i, v, label in rows], schema).repartition(3)


def made_up(n, seed=3):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(7, 8))
    rows = [(i, (centres[i % 7] + rng.normal(size=8) * 0.05).astype(np.float32).tolist(), [0, 1, None][i % 3]) for i in range(n)]
    odd = [(n, None, 1), (n + 1, [math.nan] * 8, 1), (n + 2, [math.inf] + [0.0] * 7, 1), (n + 3, [None] + [0.0] * 7, 1), (n + 4, [], 1)]
    return rows, rows + odd + [rows[5], rows[5]]


def brute_force_codes(rows, entries, rounds):
    rows = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows)
    pieces = [[v[2 * p:2 * p + 2] for _, v in rows] for p in range(4)]
    codes, books = [], []
    for part in pieces:
        book = [list(x) for x in part[:entries]]

        def nearest(x):
            return min(range(len(book)), key=lambda e: (sum((a - b) ** 2 for a, b in zip(x, book[e])), e))

        for _ in range(rounds):
            chosen = [nearest(x) for x in part]
            for e in set(chosen):
                own = [x for x, c in zip(part, chosen) if c == e]
                book[e] = [sum(c) // len(own) for c in zip(*own)]
        codes.append([nearest(x) for x in part])
        books.append(book)
    return [(i, *c) for (i, _), *c in zip(rows, *codes)], books


@pytest.mark.parametrize("entries", [1, 5, 16])
def test_vector_codes(spark, entries):
    good, rows = made_up(400)
    found = vector_codes.compress(embeddings(spark, rows), entries=entries, keep=("label",))
    codes, books = brute_force_codes([(i, v) for i, v, _ in good + [good[5], good[5]]], entries, 4)
    assert [b.tolist() for b in found.codebooks] == books
    assert sorted((r.id, *r.codes) for r in found.codes.collect()) == sorted(codes)


def test_equal_and_large_vectors_and_none(spark):
    same = embeddings(spark, [(i, [1.0, 2.0, 3.0, 1e30], 0) for i in range(300)])
    found = vector_codes.compress(same)
    assert {(tuple(r.codes), r.error) for r in found.codes.collect()} == {((0, 0, 0, 0), 0)}
    assert vector_codes.compress(same.limit(0)).codes.collect() == []
    assert whitening.whiten(same).explained == []
    assert whitening.whiten(same.limit(0)).rows.collect() == []


def test_whitening(spark):
    good, rows = made_up(400)
    rows = [(i, v and v + [v[0]], label) for i, v, label in rows]  # one dimension repeats another
    found = whitening.whiten(embeddings(spark, rows), components=6)
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v + [v[0]]] for _, v, _ in good + [good[5], good[5]]])
    n, total = len(x), x.sum(axis=0)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ axes[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
    got = found.rows.orderBy("id").collect()
    order = sorted(range(n), key=lambda i: (good + [good[5], good[5]])[i][0])
    white = np.array([r.whitened for r in got])
    assert np.allclose(np.abs(white), np.abs(expected[order]), atol=1e-8)
    assert [int(r.deviation) for r in got] == [int(((n * x[i] - total) ** 2).sum()) for i in order]
    assert np.allclose(found.explained, (values / values.sum())[::-1][:6])
    assert found.n == n and found.identity_error < 1e-9
    assert len(whitening.whiten(embeddings(spark, rows)).explained) == 8


def test_tables_of_codes_and_components(spark, tmp_path):
    good, rows = made_up(60)
    embeddings(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    codes, books = brute_force_codes([(i, v) for i, v, _ in good + [good[5], good[5]]], 256, 4)
    table = queries.vector_code_table(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id, r.code) for r in table) == sorted((i, "".join(f"{x:02x}" for x in c)) for i, *c in codes)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    assert {r.codebooks_sha256 for r in table} == {digest}
    labels = {i: label for i, _, label in rows}
    assert all(r.label_error == sum(o.error for o in table if labels[o.vec_id] == labels[r.vec_id]) for r in table)
    components = queries.whitened_components(spark, str(tmp_path)).collect()
    assert len(components) == 62 * 8 and {r.component for r in components} == set(range(1, 9))


def test_documents_that_only_share_common_shingles_are_not_searched_together(spark):
    rng = random.Random(4)
    texts = [[rng.choice("abcdefghijkl") for _ in range(60)] for _ in range(200)]  # made up: every shingle is in several texts
    texts[1] = [*texts[0][:-1], "z"]
    docs = spark.createDataFrame([(i, i, i, " ".join(t)) for i, t in enumerate(texts)], "row long, doc_id long, text_key long, text string")
    found = ngram_join._clusters(ngram_join._profiles(docs, 3, 90), 90).collect()
    assert {r.row for r in found} == {0, 1} and len({r.cluster for r in found}) == 1
