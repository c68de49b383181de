"""The store after failures, empty starts, and sources whose files do not match."""

import pathlib

import pytest
from pyspark.sql import functions as F

from dimsmith.operators import type1, type2
from dimsmith.operators.feed import late_changes
from dimsmith.operators.keys import KeyViolation
from dimsmith.plans import jobs
from dimsmith.plans import warehouse as w
from dimsmith.session import new_run_dir
from dimsmith.sources.store import DimensionStore
from dimsmith.sources.tables import SchemaMismatch, read_changes, read_snapshot_csv
from dimsmith.spec import CUSTOMER


def files_below(folder: str) -> dict[str, float]:
    return {str(p): p.stat().st_mtime_ns for p in pathlib.Path(folder.removeprefix("file:")).rglob("*.parquet")}


def test_a_run_after_a_failed_write_gives_the_uninterrupted_result(spark, sf001):
    snapshot, feed = w.snapshot(spark, sf001), w.feed(spark, sf001)
    store = DimensionStore(spark, new_run_dir(spark, "failed"))
    jobs.initialize(store, snapshot)
    broken = store.read("type1").withColumn("name", F.raise_error(F.lit("lost")).cast("string"))
    with pytest.raises(Exception, match="lost"):
        store.commit("broken", type1=broken)
    store.write_table("type1", store.read("type1").limit(1))  # written, then the run dies before it is recorded
    again = DimensionStore(spark, store.root)
    result = jobs.run_type1(again, feed)
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(map(tuple, w.scd1_apply(spark, sf001).collect()), key=repr)
    late = DimensionStore(spark, store.root)
    late.runs()
    again.commit("other")
    with pytest.raises(RuntimeError, match="another run"):
        late.commit("second writer")


def test_finished_versions_are_never_written_again(spark, sf001):
    feed = w.feed(spark, sf001)
    store = DimensionStore(spark, new_run_dir(spark, "finished"))
    jobs.seed(store, w.snapshot(spark, sf001), ("type2",))
    jobs.run_type2(store, feed.filter("source_file < 'customers_cdc_20240215'"))
    finished, files = store.closed_versions().collect(), files_below(store.root)
    kept = {f for f in files if "is_current=false" in f}
    jobs.run_type2(store, feed)
    assert finished and set(finished) < set(store.closed_versions().collect())
    assert kept and kept <= set(files_below(store.root)) and all(files_below(store.root)[f] == files[f] for f in kept)
    last = [f for f in files_below(store.root) if store.latest().type2 in f and "is_current=false" in f]
    assert sum(spark.read.parquet(f).count() for f in last) == store.latest().closed_rows


def test_a_feed_that_is_applied_twice_is_staged_once(spark, sf001, monkeypatch):
    # Made-up changes besides: repeated ones, and some without a key, a time or a known operation.
    feed = w.feed(spark, sf001)
    some = feed.orderBy("change_seq", "source_file").limit(5)
    for name, value in ((CUSTOMER.event_time, None), (CUSTOMER.op, "X")):
        feed = feed.union(some.withColumn(name, F.lit(value).cast(some.schema[name].dataType)))
    newest = F.lit("2100-01-01").cast("timestamp_ntz")
    no_key = some.withColumns({CUSTOMER.key: F.lit(None).cast("long"), CUSTOMER.op: F.lit("I"), CUSTOMER.event_time: newest})
    feed = feed.union(some).union(no_key)
    store = DimensionStore(spark, new_run_dir(spark, "twice"))
    jobs.seed(store, w.snapshot(spark, sf001), ("type2",))
    jobs.run_type2(store, feed)
    wanted = jobs.run_type2(store, feed).collect()

    stage_changes, calls = jobs.stage_changes, []
    monkeypatch.setattr(jobs, "stage_changes", lambda *given: calls.append(given) or stage_changes(*given))
    monkeypatch.setattr(w, "feed", lambda *_: feed)
    found = w.scd2_rerun_same_feed(spark, sf001).collect()
    assert len(calls) == 1
    assert sorted(found, key=repr) == sorted(wanted, key=repr) and any(r.customer_id is None for r in found)


def without_cached_plans(plan: str) -> str:
    """A plan's text without the plans below the scans of cached tables."""
    kept, cached_at = [], None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if cached_at is None or depth <= cached_at:
            cached_at = depth if "InMemoryRelation" in line else None
            kept.append(line)
    return "\n".join(kept)


def test_an_apply_does_not_shuffle_the_dimension(spark, sf001):
    store = DimensionStore(spark, new_run_dir(spark, "buckets"))
    jobs.initialize(store, w.snapshot(spark, sf001))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    stage = jobs.staged(w.feed(spark, sf001), CUSTOMER, store.buckets)
    try:
        stage.count()
        # Read by another session's store as well, which knows the tables by their folders only.
        for fresh in (store, DimensionStore(spark, store.root)):
            target = fresh.open_versions()
            for plan in (
                type1.apply(fresh.read("type1"), stage),
                type1.merge_match(fresh.read("type1"), stage),
                type2.closed_or_kept(target, stage),
                type2.updates_without_equal_version(target, stage),
            ):
                text = plan._jdf.queryExecution().executedPlan().toString()
                outside = without_cached_plans(text)
                assert "Bucketed: true" in outside and "Exchange" not in outside, text
    finally:
        stage.unpersist()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


@pytest.mark.parametrize("kind", ["type1", "type2"])
def test_a_stopped_job_resumes_with_the_next_file(spark, sf001, kind, monkeypatch):
    names = [r[0] for r in w.feed(spark, sf001).select("source_file").distinct().orderBy("source_file").limit(4).collect()]
    feed = w.feed(spark, sf001).filter(F.col("source_file").isin(names) & F.col("customer_id").isNotNull())
    whole, stopped = (DimensionStore(spark, new_run_dir(spark, name)) for name in ("whole", "stopped"))
    for store in (whole, stopped):
        jobs.seed(store, w.snapshot(spark, sf001), (kind,))
    want = jobs.apply_by_file(whole, feed, kind)
    apply_files, calls = jobs._apply_files, []

    def dies_at_the_third(store, feed, kind, files, spec):
        calls.append([name for name, _ in files])
        if len(calls) == 3:
            raise OSError("executor lost")
        return apply_files(store, feed, kind, files, spec)

    monkeypatch.setattr(jobs, "_apply_files", dies_at_the_third)
    with pytest.raises(OSError):
        jobs.apply_by_file(stopped, feed, kind, files_per_run=1)
    got = jobs.apply_by_file(DimensionStore(spark, stopped.root), feed, kind, files_per_run=1)
    assert calls == [[n] for n in (*names[:3], *names[2:])]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_a_missing_key_in_the_feed_writes_no_table(spark, sf001):
    store = DimensionStore(spark, new_run_dir(spark, "no-key"))
    bad = w.feed(spark, sf001).filter("op = 'I'").limit(1).withColumn(CUSTOMER.key, F.lit(None).cast("bigint"))
    with pytest.raises(KeyViolation):
        jobs.seed_and_apply(store, w.snapshot(spark, sf001), bad)
    assert not files_below(store.root) and store.latest() is None


def test_a_new_store_counts_as_empty(spark, sf001):
    feed = w.feed(spark, sf001).filter(F.col(CUSTOMER.key).isNotNull())
    stage = jobs.stage_changes(feed)
    opened = stage.filter(F.col("op").isin("I", "U")).count()
    for kind, run in (("type1", jobs.run_type1), ("type2", jobs.run_type2)):
        store = DimensionStore(spark, new_run_dir(spark, f"empty-{kind}"))
        assert run(store, feed).count() == opened


def test_a_refused_key_leaves_the_dimension_as_it_was(spark, sf001):
    store = DimensionStore(spark, new_run_dir(spark, "refused"))
    snapshot = w.snapshot(spark, sf001)
    jobs.initialize(store, snapshot)
    bad = w.feed(spark, sf001).filter("op = 'I'").limit(1).withColumn(CUSTOMER.key, F.lit(None).cast("bigint"))
    with pytest.raises(KeyViolation):
        jobs.run_type1(store, bad)
    assert store.read("type1").count() == snapshot.count()
    jobs.initialize(store, snapshot)
    assert store.read("type2").agg(F.min("surrogate_id")).first()[0] == 1


def test_a_file_without_a_column_is_refused(spark, sf001):
    feed, folder = w.feed(spark, sf001), new_run_dir(spark, "columns")
    feed.limit(20).write.parquet(f"{folder}/a")
    feed.limit(20).drop("city").write.mode("append").parquet(f"{folder}/a")
    with pytest.raises(SchemaMismatch, match="city"):
        read_changes(spark, f"{folder}/a")


def test_ordinary_csv_keeps_quotes_and_line_breaks(spark, tmp_path):
    # Names made up for the test.
    (tmp_path / "a.csv").write_text(
        "customer_id,name,email,city,created_at,updated_at\n"
        '1,"Ann ""Al"" Lee","a,b@x",,2024-01-01 00:00:00,2024-01-01 00:00:00\n'
        '2,"Two\nlines",,"",2024-01-01 00:00:00.5,2024-01-01 00:00:00\n'
    )
    rows = read_snapshot_csv(spark, str(tmp_path), line_breaks=True).orderBy("customer_id").collect()
    assert [r["name"] for r in rows] == ['Ann "Al" Lee', "Two\nlines"] and rows[0].email == "a,b@x"


def test_lateness_ignores_daylight_saving(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        files = spark.sql(
            "SELECT * FROM VALUES ('a', TIMESTAMP_NTZ'2024-03-10 04:00:00', 'p'), ('b', TIMESTAMP_NTZ'2024-03-10 05:30:00.25', 'p') "
            "AS t(source_file, landed_at, producer)"
        )
        feed = spark.createDataFrame([], CUSTOMER.feed_schema)
        row = spark.sql("SELECT 1L AS customer_id, 7L AS change_seq, 'b' AS source_file, TIMESTAMP_NTZ'2024-03-10 02:30:00' AS change_ts")
        late = late_changes(feed.unionByName(row, allowMissingColumns=True), files).collect()
        assert [r.lateness_us for r in late] == [3 * 3600 * 10**6 + 250_000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
