"""Jobs without a SQL statement of their result, checked against the row-by-row model."""

import os
from pathlib import Path

import pytest

from dimsmith.operators import replay
from dimsmith.plans import warehouse as w

import simulate as sim
from compare import same_multiset, diff

T1 = ["customer_id", "name", "email", "city", "created_at", "updated_at"]
T2 = ["surrogate_id", "customer_id", "name", "email", "city", "effective_from", "effective_to",
      "is_current", "created_at", "updated_at"]


def rows(df):
    return [r.asDict() for r in df.collect()]


def as_tuples(dicts, cols):
    return [tuple(d[c] for c in cols) for d in dicts]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def small(spark, request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return root, rows(w.snapshot(spark, root)), rows(w.feed(spark, root))


def test_full_history_matches_one_change_at_a_time(spark, small):
    root, snap, feed = small
    seed = sim.seed_type2(snap)
    want = sim.full_history(seed, feed, len(seed) + 1)
    got = rows(w.scd2_full_history(spark, root))
    a, b = as_tuples(got, T2), as_tuples(want, T2)
    assert same_multiset(a, b), diff(a, b)


def _files_in_name_order(feed):
    return sorted({r["source_file"] for r in feed})


def test_type1_by_file_matches_sequential_runs(spark, small):
    root, snap, feed = small
    state = {r["customer_id"]: {c: r[c] for c in T1} for r in snap}
    for f in _files_in_name_order(feed):
        try:
            state = sim.apply_type1(state, sim.stage([r for r in feed if r["source_file"] == f]))
        except sim.KeyError_:
            break
    got = as_tuples(rows(w.scd1_apply_by_file(spark, root)), T1)
    want = as_tuples(state.values(), T1)
    assert same_multiset(got, want), diff(got, want)


def test_type2_by_file_matches_sequential_runs(spark, small):
    root, snap, feed = small
    versions = sim.seed_type2(snap)
    next_id = len(versions) + 1
    for f in _files_in_name_order(feed):
        versions, next_id = sim.apply_type2(versions, sim.stage([r for r in feed if r["source_file"] == f]), next_id)
    got = as_tuples(rows(w.scd2_apply_by_file(spark, root)), T2)
    want = as_tuples(versions, T2)
    assert same_multiset(got, want), diff(got, want)


@pytest.mark.parametrize("job", [test_full_history_matches_one_change_at_a_time, test_type2_by_file_matches_sequential_runs])
def test_cuts_in_the_changes_of_a_customer_leave_the_result(spark, small, monkeypatch, job):
    monkeypatch.setattr(replay, "STRETCH", 2)
    job(spark, small)


def test_full_history_keeps_little_more_than_its_rows(spark, sf01):
    def size(folder):
        return sum(f.stat().st_size for f in Path(folder.removeprefix("file:")).rglob("*") if f.is_file())

    kept = spark.sparkContext.getCheckpointDir()
    before = size(kept)
    w.scd2_full_history(spark, sf01).count()
    tables = sum(os.path.getsize(f"{sf01}/{t}.parquet") for t in ("customer_cdc", "customer_snapshot"))
    assert size(kept) - before < 3 * tables
