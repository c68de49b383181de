"""Deduplication of small made-up texts and vectors against brute-force versions."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from dimsmith.llm import components, embedding_dedup, exact_dedup, near_dedup

DOCS = "doc_id long, text string, keep_id string, kept int"


def words(rng, n):
    return [rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(n)]


def test_exact_duplicates_fold_white_space_and_survive_odd_rows(spark):
    texts = ["a b", "a  b", "a\t\nb", "a b", "", None, " ", "A b", "x" * 300_000] + ["hot"] * 300 + [None] * 3
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts)] + [(None, "lone", None, None), (2, "a b", None, None)]
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = sorted(
        (i is None, i or 0, min((k for k in g if k is not None), default=None), len(g)) for g in groups.values() for i in g
    )
    docs = spark.createDataFrame(rows, DOCS)
    found = exact_dedup.find_duplicates(docs).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.keep_id, r.group_size) for r in found) == want
    assert all(r.kept == (r.doc_id == r.keep_id or r.keep_id is None) for r in found)
    kept = exact_dedup.drop_duplicates(docs)
    assert sorted(kept.columns) == sorted(docs.columns) and kept.filter("text = 'hot'").count() == 1
    assert exact_dedup.find_duplicates(docs.limit(0)).count() == 0


def test_alignment_equals_the_full_table():
    rng = np.random.default_rng(3)
    for _ in range(200):
        a, b = (rng.integers(0, 6, rng.integers(1, 25)).astype(np.uint64) for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = max(table[i, j + 1], table[i + 1, j], table[i, j] + (x == y))
        assert near_dedup.aligned(a, b, max(len(a), len(b))) == table[-1, -1]


def test_near_duplicates_find_every_similar_pair(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(40):
        text = words(rng, rng.randrange(60, 200))
        texts.append(text)
        for changes in (1, 2, 12):
            copy = list(text)
            for at in rng.sample(range(len(copy)), changes):
                copy[at] = "new" + str(rng.randrange(10**6))
            texts.append(copy)
    rows = [(i, " ".join(t), "x", 1) for i, t in enumerate(texts)]
    n = len(rows)
    rows += [(n, None, None, None), (n + 1, "", "", 0), (n + 2, "two words", "", 0), (n + 3, "same " * 500, "", 0)]
    rows += [(n + 4, "same " * 490, "", 0), (n + 5, rows[0][1], "", 0), (None, rows[0][1], "", 0)]
    runs = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    root = list(range(n))
    for i in range(n):
        for j in range(i):
            if len(runs[i] & runs[j]) / len(runs[i] | runs[j]) >= 0.8:
                old, new = sorted((root[i], root[j]))[::-1]
                root = [new if r == old else r for r in root]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r for r in near_dedup.find_near_duplicates(docs).collect()}
    assert len(found) == len(rows)
    assert [found[i].class_id for i in range(n)] == root
    assert [found[n + i].class_id - n for i in range(5)] == [0, 0, 2, 3, 3]
    assert found[n + 5].class_id == 0 and not found[n + 5].kept
    assert near_dedup.find_near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_move_only_texts_that_may_have_a_partner(spark, monkeypatch):
    # Made-up texts: 300 have nothing in common, 6 share most words, and one of these comes twice, as does a null key.
    rng = random.Random(4)
    rows = [(i, " ".join(words(rng, 80)), "", 0) for i in range(300)]
    shared = words(rng, 100)
    rows += [(300 + i, " ".join([*shared, "own%d" % i, *words(rng, 8 * i)]), "", 0) for i in range(6)]
    rows += [rows[302], (None, rows[300][1], "", 0), (None, None, "", 0)]
    compare, given = near_dedup.confirmed, []

    def counted(pairs, docs, least):
        given.append(docs.count())
        return compare(pairs, docs, least)

    monkeypatch.setattr(near_dedup, "confirmed", counted)
    found = near_dedup.find_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert len(given) > 1 and max(given) <= 8
    classes = {r.doc_id: r.class_id for r in found if r.doc_id is not None}
    assert len(classes) == 306 and all(classes[i] == i for i in range(300))
    assert [classes[i] for i in (300, 301, 302)] == [300] * 3
    assert {(r.class_id, r.kept) for r in found if r.doc_id is None} == {(300, True), (None, True)}


def test_near_duplicates_meet_within_a_large_template_group(spark):
    # Made-up texts of 115 runs, 100 of them a template: alone that is a similarity of 0.77, with 4 more runs 0.83.
    rng = random.Random(8)
    template = words(rng, 104)
    rows = []
    for i in range(300):
        shared = ["pair%d-%d" % (i, n) for n in range(4)]
        rows += [(2 * i + j, " ".join(template + shared + ["own%d-%d-%d" % (i, j, n) for n in range(11)]), "", 0) for j in (0, 1)]
    rng.shuffle(rows)
    found = near_dedup.find_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i in range(600)}


def test_near_duplicates_meet_where_all_they_share_is_frequent(spark, monkeypatch):
    # Made-up texts of 40 passages, each in one of two wordings; every second text rewords two passages of the one before.
    monkeypatch.setattr(near_dedup, "CROWD", 2)
    monkeypatch.setattr(near_dedup, "BLOCK_RUNS", 4000)
    rng = random.Random(12)
    passages = [[" ".join(words(rng, 10)) for _ in range(2)] for _ in range(40)]
    rows = []
    for i in range(100):
        chosen = [rng.randrange(2) for _ in passages]
        for j in (0, 1):
            rows.append((2 * i + j, " ".join(p[c] for p, c in zip(passages, chosen)), "", 0))
            for at in rng.sample(range(40), 2):
                chosen[at] = 1 - chosen[at]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, DOCS)
    found = near_dedup.find_near_duplicates(docs).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i in range(200)}

    # Without any other comparison, the blocks of a crowd find every pair.
    docs = docs.selectExpr("doc_id AS key", "text")
    runs = near_dedup.text_runs(docs).selectExpr("*", "key AS root", "9 AS texts")
    links = near_dedup.links_in_crowds(runs, docs, 0.8).collect()
    assert sorted(tuple(sorted(r)) for r in links) == [(i, i + 1) for i in range(0, 200, 2)]


def test_near_duplicates_find_groups_around_a_template(spark):
    # Made-up texts of 115 runs: 100 of a template, 4 of a group of 30 texts and 11 of their own.
    rng = random.Random(18)
    template = words(rng, 104)
    rows = []
    for i in range(20):
        shared = ["group%d-%d" % (i, n) for n in range(4)]
        rows += [(30 * i + j, " ".join(template + shared + ["own%d-%d-%d" % (i, j, n) for n in range(11)]), "", 0) for j in range(30)]
    rng.shuffle(rows)
    found = near_dedup.find_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 30 for i in range(600)}


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3), (3, 2), (500, 120)]
    found = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 0 for i in range(1, 21)} | {100 + i: 100 for i in range(1, 30)} | {500: 100}
    assert found == want


@pytest.mark.parametrize("cluster_rows", [1000, 60])
def test_embedding_links_equal_brute_force(spark, monkeypatch, cluster_rows):
    monkeypatch.setattr(embedding_dedup, "CLUSTER_ROWS", cluster_rows)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(120, 16))
    near = np.repeat(base[:4], 20, axis=0) + rng.normal(size=(80, 16)) * 0.12
    x = np.concatenate([base, near, base[:5], base[5:8] * 3]).astype(np.float32)
    rows = [(i, v.tolist(), i % 2 if i < 120 else 0, "extra") for i, v in enumerate(x)]
    n = len(rows)
    rows += [(n, None, 0, ""), (n + 1, [0.0] * 16, 0, ""), (n + 2, [float("nan")] * 16, 0, ""), (n + 3, [None] * 16, 0, "")]
    rows += [(n + 4, x[0].tolist(), None, ""), (n + 5, [], 0, "")]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:n]])
    links = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(links, False)
    root = np.arange(n)
    for _ in range(n):
        root = np.minimum(root, np.where(links, root, n).min(1))
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, component_id string")
    found = {r.vec_id: r for r in embedding_dedup.find_similar(vectors).collect()}
    assert len(found) == len(rows)
    assert sum(found[i].n_links for i in range(n)) >= 0.98 * links.sum()
    assert all(found[i].n_links <= links[i].sum() for i in range(n))
    assert np.mean([found[i].component_id == root[i] for i in range(n)]) >= 0.98
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(n, n + 6))
    assert embedding_dedup.find_similar(vectors.limit(0)).count() == 0


@pytest.mark.parametrize("noise", [0.1, 0.24])
def test_links_of_a_dense_group_over_many_clusters_are_found(spark, monkeypatch, noise):
    monkeypatch.setattr(embedding_dedup, "CLUSTER_ROWS", 50)
    monkeypatch.setattr(embedding_dedup, "ASKING_ROWS", 300)
    rng = np.random.default_rng(2)
    middle = rng.normal(size=16)
    dense = middle / np.linalg.norm(middle) + rng.normal(size=(900, 16)) * noise / 4
    x = np.concatenate([dense, rng.normal(size=(300, 16))])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = int((unit @ unit.T >= 0.93).sum()) - len(x)
    vectors = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    found = embedding_dedup.find_similar(vectors).collect()
    assert 0.9 * links <= sum(r.n_links for r in found) <= links
    assert {r.component_id for r in found if r.vec_id < 800} == {0}
