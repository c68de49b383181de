"""Nearest neighbours against a comparison of all vectors."""

import numpy as np
import pytest

from dimsmith.llm import nearest


def plain(vectors, queries, count):
    out = []
    sound = {k: np.array(v, float) for k, v in vectors if k is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    for k in queries:
        if k in sound:
            like = [(-float((sound[k] * v).sum()), other) for other, v in sound.items() if other != k and len(v) == len(sound[k])]
            out += [(k, rank, other, -s) for rank, (s, other) in enumerate(sorted(like)[:count], 1)]
    return out


@pytest.fixture
def small_shards(monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 150)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 20)
    monkeypatch.setattr(nearest, "LEAF_ROWS", 10)


def test_full_reach_is_exact(spark, small_shards):
    rng = np.random.default_rng(3)
    # Whole numbers make many ties; a third of the rows are copies of one vector.
    vectors = [(i, rng.integers(-3, 4, 6).astype(float).tolist()) for i in range(900)]
    vectors += [(i, [1.0, 2.0, 0.0, 0.0, 1.0, 1.0]) for i in range(900, 1350)]
    vectors += [(2000, None), (2010, [0.0] * 6), (2020, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2030, [float("nan")] * 6)]
    vectors += [(2040, [1.0, 2.0]), (2050, [3.0, 1.0]), (2060, [7.0]), (None, [1.0] * 6)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    got = nearest.find_nearest(table, table.filter("vec_id % 10 = 0"), count=7, reach=1.0).collect()
    want = plain(vectors, [k for k, _ in vectors if k is not None and k % 10 == 0], 7)
    assert sorted(map(tuple, got)) == sorted(want)


def test_default_reach_finds_nine_of_ten(spark, small_shards):
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(12, 48))
    vectors = [(i, (middles[i % 12] + rng.normal(size=48)).tolist()) for i in range(2_000)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    got = nearest.find_nearest(table, table.filter("vec_id % 20 = 0")).collect()
    want = plain(vectors, range(0, 2_000, 20), 20)
    assert len(got) == len(want)
    assert len({(q, k) for q, _, k, _ in got} & {(q, k) for q, _, k, _ in want}) >= 0.9 * len(want)


def test_no_vectors_no_neighbours(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.find_nearest(empty, empty).count() == 0
