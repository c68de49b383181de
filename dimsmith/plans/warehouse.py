"""Named jobs and reports over a warehouse folder of customer tables.

The folder holds ``customer_snapshot``, ``customer_cdc``, ``customer_history`` and
``cdc_files`` as Parquet (``<name>.parquet``).  Every function takes the session
and that folder and returns a DataFrame.  Jobs that write dimension tables do so
in a fresh store folder under the session's store root (see
:mod:`dimsmith.session`) and return the committed table, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dimsmith.operators import bitemporal, erasure, facts
from dimsmith.operators import feed as feed_ops
from dimsmith.operators import history as history_ops
from dimsmith.operators import reconcile, repair, type1, type2
from dimsmith.functions.columns import ts_literal
from dimsmith.operators.changes import changes_from_snapshot
from dimsmith.operators.changes import latest_per_key as newest_rows
from dimsmith.operators.changes import rank_changes as rank_feed
from dimsmith.operators.changes import stage_changes as stage_feed
from dimsmith.operators.keys import key_violations, require_unique_keys
from dimsmith.plans import jobs
from dimsmith.session import new_run_dir
from dimsmith.sources.store import DimensionStore
from dimsmith.sources.tables import (
    read_changes,
    read_files_register,
    read_history,
    read_snapshot,
    table_path,
)
from dimsmith.spec import CUSTOMER

log = logging.getLogger(__name__)
spec = CUSTOMER

# Cut-off of the partial first run in the restart jobs: files of windows ending
# before 15 February 2024.
RESTART_CUTOFF = "customers_cdc_20240215"
AS_OF_INSTANT = "2023-06-30 00:00:00"
EXTRACT_WINDOW = ("2023-10-01 00:00:00", "2024-01-01 00:00:00")
# When the snapshot export was taken.
SNAPSHOT_TIME = "2024-01-01 00:00:00"
LIVE_DAYS = ("2023-01-01", "2023-12-31")
# First and last month of the monthly customer snapshots.
SNAPSHOT_MONTHS = ("2018-12-01", "2023-12-01")


# ---- inputs -------------------------------------------------------------------

def snapshot(spark: SparkSession, root: str) -> DataFrame:
    return read_snapshot(spark, table_path(root, "customer_snapshot"))


def feed(spark: SparkSession, root: str) -> DataFrame:
    return read_changes(spark, table_path(root, "customer_cdc"))


def history(spark: SparkSession, root: str) -> DataFrame:
    return read_history(spark, table_path(root, "customer_history"))


def files(spark: SparkSession, root: str) -> DataFrame:
    return read_files_register(spark, table_path(root, "cdc_files"))


def sales(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "customer_sales"))


def _stage(spark: SparkSession, root: str) -> DataFrame:
    return stage_feed(feed(spark, root))


def _kept_stage(spark: SparkSession, root: str) -> DataFrame:
    """The stage, written once for jobs that read it several times; logs its size."""
    out, seen = f"{new_run_dir(spark, 'stage')}/stage", Observation()
    stage = _stage(spark, root)
    stage.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(out)
    log.info("staged %d changes", seen.get["rows"])
    return spark.read.schema(stage.schema).parquet(out)


def _store(spark: SparkSession, job: str) -> DimensionStore:
    return DimensionStore(spark, new_run_dir(spark, job))


def _seeded_store(spark: SparkSession, root: str, job: str, kind: str) -> DimensionStore:
    store = _store(spark, job)
    jobs.seed(store, snapshot(spark, root), (kind,))
    return store


# ---- scans --------------------------------------------------------------------

def change_feed_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered change row, typed, repeats kept."""
    return feed(spark, root)


def snapshot_scan(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot export, typed."""
    return snapshot(spark, root)


# ---- staging ------------------------------------------------------------------

def stage_changes(spark: SparkSession, root: str) -> DataFrame:
    """The latest change per customer over the whole feed; logs the staged count."""
    return _kept_stage(spark, root)


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's newest feed row with all ten feed columns."""
    return newest_rows(feed(spark, root))


def rank_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every feed row with its newest-first position among its customer's rows."""
    return rank_feed(feed(spark, root))


def sort_changes(spark: SparkSession, root: str) -> DataFrame:
    """The stage in event-time order, NULL last."""
    return _stage(spark, root).orderBy(F.col(spec.event_time).asc_nulls_last())


# ---- seeding and initialisation -------------------------------------------------

def initialize(spark: SparkSession, root: str) -> DataFrame:
    """Reset a store, validate the snapshot keys, seed both dimensions, report counts."""
    counts = jobs.initialize(_store(spark, "initialize"), snapshot(spark, root))
    return spark.createDataFrame(
        [(counts.snapshot_rows, counts.type1_rows, counts.type2_rows)],
        "snapshot_rows bigint, type1_rows bigint, type2_rows bigint",
    )


def scd1_seed(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot written as a Type 1 table after key validation."""
    return _seeded_store(spark, root, "scd1_seed", "type1").read("type1")


def scd2_seed(spark: SparkSession, root: str) -> DataFrame:
    """One open version per snapshot row, ids 1..n by key, written after validation."""
    return _seeded_store(spark, root, "scd2_seed", "type2").read("type2")


def snapshot_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot keys that are NULL or repeated, with their row counts."""
    return key_violations(snapshot(spark, root), spec.key, "n_rows")


# ---- Type 1 -------------------------------------------------------------------

def _seed1(spark: SparkSession, root: str) -> DataFrame:
    return type1.seed(snapshot(spark, root))


def scd1_apply(spark: SparkSession, root: str) -> DataFrame:
    """Seed Type 1 from the snapshot and apply the whole feed once; a key error in either writes nothing."""
    store = _store(spark, "scd1_apply")
    jobs.seed_and_apply(store, snapshot(spark, root), feed(spark, root), ("type1",))
    return store.read("type1")


def scd1_delete(spark: SparkSession, root: str) -> DataFrame:
    """The seeded Type 1 table without the customers whose staged change is a delete."""
    return type1.delete(_seed1(spark, root), _stage(spark, root))


def semi_join_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Seeded Type 1 rows that a staged delete removes."""
    return type1.deleted_rows(_seed1(spark, root), _stage(spark, root))


def scd1_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The seeded Type 1 table merged with the staged inserts and updates."""
    return type1.upsert(_seed1(spark, root), _stage(spark, root))


def merge_match(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the seeded Type 1 table and of staged upserts, flagged by side."""
    return type1.merge_match(_seed1(spark, root), _stage(spark, root))


def scd1_rerun_same_feed(spark: SparkSession, root: str) -> DataFrame:
    """Type 1 after applying the whole feed twice (a restart that re-reads every file)."""
    store = _seeded_store(spark, root, "scd1_rerun", "type1")
    jobs.run_type1(store, feed(spark, root))
    return jobs.run_type1(store, feed(spark, root))


def scd1_restart_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Type 1 after a partial run (files before the cut-off) and a restart over all files."""
    store = _seeded_store(spark, root, "scd1_restart", "type1")
    all_rows = feed(spark, root)
    jobs.run_type1(store, all_rows.filter(F.col(spec.source_file) < F.lit(RESTART_CUTOFF)))
    return jobs.run_type1(store, all_rows)


def scd1_apply_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Type 1 maintained by one committed run per change file, in file-name order."""
    store = _seeded_store(spark, root, "scd1_by_file", "type1")
    return jobs.apply_by_file(store, feed(spark, root), "type1")


def sort_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The applied Type 1 table in key order."""
    return scd1_apply(spark, root).orderBy(F.col(spec.key).asc_nulls_last())


def dimension_diff(spark: SparkSession, root: str) -> DataFrame:
    """Customers added, removed or changed by the Type 1 apply."""
    return reconcile.type1_diff(_seed1(spark, root), scd1_apply(spark, root))


# ---- Type 2 -------------------------------------------------------------------

def scd2_apply(spark: SparkSession, root: str) -> DataFrame:
    """Seed Type 2 from the snapshot and apply the whole feed once."""
    store = _store(spark, "scd2_apply")
    jobs.seed_and_apply(store, snapshot(spark, root), feed(spark, root), ("type2",))
    return store.read("type2")


def scd2_apply_to_history(spark: SparkSession, root: str) -> DataFrame:
    """Apply the whole feed to the existing history; the result goes to a new location."""
    target, store = history(spark, root), _store(spark, "scd2_to_history")
    size = target.count()
    store.commit("type2", type2=type2.apply(target, _kept_stage(spark, root)), restart=True, size=size)
    return store.read("type2")


def scd2_rerun_same_feed(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 after applying the whole feed twice; shows the apply is not idempotent."""
    store, changes = _seeded_store(spark, root, "scd2_rerun", "type2"), feed(spark, root)
    stage = jobs.staged(changes, spec, store.buckets)
    try:
        jobs.run_type2(store, changes, stage=stage)
        return jobs.run_type2(store, changes, stage=stage)
    finally:
        stage.unpersist()


def scd2_restart_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 after a partial run and a restart that re-reads every file."""
    store = _seeded_store(spark, root, "scd2_restart", "type2")
    all_rows = feed(spark, root)
    jobs.run_type2(store, all_rows.filter(F.col(spec.source_file) < F.lit(RESTART_CUTOFF)))
    return jobs.run_type2(store, all_rows)


def scd2_apply_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 maintained by one committed run per change file, in file-name order."""
    store = _seeded_store(spark, root, "scd2_by_file", "type2")
    return jobs.apply_by_file(store, feed(spark, root), "type2")


def scd2_current(spark: SparkSession, root: str) -> DataFrame:
    """Open versions of the existing history."""
    return type2.current(history(spark, root))


def detect_changes(spark: SparkSession, root: str) -> DataFrame:
    return type2.detect_changes(history(spark, root), _stage(spark, root))


def join_changed_versions(spark: SparkSession, root: str) -> DataFrame:
    return type2.join_changed_versions(history(spark, root), _stage(spark, root))


def join_deleted_versions(spark: SparkSession, root: str) -> DataFrame:
    return type2.join_deleted_versions(history(spark, root), _stage(spark, root))


def anti_join_current(spark: SparkSession, root: str) -> DataFrame:
    return type2.anti_join_current(history(spark, root), _stage(spark, root))


def scd2_close_changed(spark: SparkSession, root: str) -> DataFrame:
    return type2.close_changed(history(spark, root), _stage(spark, root))


def scd2_close_deleted(spark: SparkSession, root: str) -> DataFrame:
    return type2.close_deleted(history(spark, root), _stage(spark, root))


def scd2_open_updated(spark: SparkSession, root: str) -> DataFrame:
    return type2.open_updated(history(spark, root), _kept_stage(spark, root))


def scd2_open_inserted(spark: SparkSession, root: str) -> DataFrame:
    return type2.open_inserted(history(spark, root), _kept_stage(spark, root))


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the versions an apply to the existing history opens, with their op."""
    opened = type2.opened_versions(history(spark, root), _kept_stage(spark, root))
    return opened.select(spec.key, spec.op, spec.surrogate_id)


def key_violations_current(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the existing history with several open versions, and the NULL key."""
    return history_ops.open_version_violations(history(spark, root))


def key_violations_after_apply(spark: SparkSession, root: str) -> DataFrame:
    """Keys left with several open versions (or no key) after the Type 2 apply."""
    return history_ops.open_version_violations(scd2_apply(spark, root))


def sort_history(spark: SparkSession, root: str) -> DataFrame:
    return history(spark, root).orderBy(
        F.col(spec.key).asc_nulls_last(), F.col(spec.effective_from).asc_nulls_last()
    )


def count_current(spark: SparkSession, root: str) -> DataFrame:
    return type2.current(history(spark, root)).agg(F.count(F.lit(1)).alias("n_current"))


def scd2_as_of(spark: SparkSession, root: str) -> DataFrame:
    return history_ops.as_of(history(spark, root), AS_OF_INSTANT)


def history_changes_between(spark: SparkSession, root: str) -> DataFrame:
    return history_ops.changes_between(history(spark, root), *EXTRACT_WINDOW)


def scd2_point_in_time_join(spark: SparkSession, root: str) -> DataFrame:
    """Each sale with the customer version that was valid when it happened."""
    return facts.join_valid_versions(sales(spark, root), history(spark, root), "sold_at")


def version_counts(spark: SparkSession, root: str) -> DataFrame:
    return history_ops.version_counts(history(spark, root))


def live_count_by_day(spark: SparkSession, root: str) -> DataFrame:
    return history_ops.live_count_by_day(history(spark, root), *LIVE_DAYS)


def history_integrity(spark: SparkSession, root: str) -> DataFrame:
    return history_ops.integrity(history(spark, root))


# ---- reports across both ---------------------------------------------------------

def record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the applied Type 1 table, and rows and open rows of the applied Type 2 table."""
    t1 = scd1_apply(spark, root).count()
    t2 = scd2_apply(spark, root).groupBy().agg(
        F.count(F.lit(1)).alias("type2_rows"),
        F.count_if(F.col(spec.is_current)).alias("type2_open_rows"),
    ).first()
    return spark.createDataFrame(
        [(t1, t2["type2_rows"], t2["type2_open_rows"])],
        "type1_rows bigint, type2_rows bigint, type2_open_rows bigint",
    )


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows, delivered change rows and staged changes, as the loaders report."""
    f = feed(spark, root)
    n_snap = snapshot(spark, root).count()
    n_feed = f.count()
    n_stage = stage_feed(f).count()
    return spark.createDataFrame(
        [(n_snap, n_feed, n_stage)], "snapshot_rows bigint, feed_rows bigint, staged_rows bigint"
    )


def change_classification(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.classify(_stage(spark, root), snapshot(spark, root))


def transition_summary(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.transition_summary(change_classification(spark, root))


def scd1_scd2_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.reconcile_with_current(
        scd1_apply(spark, root),
        scd2_apply(spark, root),
        ("only_type1", "only_type2", "several_open", "attributes_differ"),
    )


def snapshot_history_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.reconcile_with_current(
        snapshot(spark, root),
        history(spark, root),
        ("missing_in_history", "missing_in_snapshot", "several_open", "attributes_differ"),
    )


# ---- feed monitoring ----------------------------------------------------------

def feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected change rows with their reason, written to a quarantine table."""
    out = f"{new_run_dir(spark, 'feed_rejects')}/quarantine"
    feed_ops.rejects(feed(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


def feed_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    return feed_ops.redeliveries(feed(spark, root))


def late_changes(spark: SparkSession, root: str) -> DataFrame:
    return feed_ops.late_changes(feed(spark, root), files(spark, root))


def feed_profile(spark: SparkSession, root: str) -> DataFrame:
    return feed_ops.profile(feed(spark, root))


def change_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    return feed_ops.heavy_hitters(feed(spark, root), 10)


def approx_keys_per_day(spark: SparkSession, root: str) -> DataFrame:
    return feed_ops.approx_keys_per_day(feed(spark, root))


# ---- replay variants ------------------------------------------------------------

def scd2_safe_replay(spark: SparkSession, root: str) -> DataFrame:
    """Apply the whole feed to the existing history with replay safeguards."""
    from dimsmith.operators.replay import safe_apply

    return safe_apply(history(spark, root), _kept_stage(spark, root))


def scd2_full_history(spark: SparkSession, root: str) -> DataFrame:
    """The seeded Type 2 dimension after every distinct change, one at a time."""
    from dimsmith.operators.replay import full_history

    return full_history(type2.seed(snapshot(spark, root)), feed(spark, root))


# ---- other ways to maintain the dimensions ------------------------------------------

def _both_dimensions(type1_rows: DataFrame, type2_rows: DataFrame) -> DataFrame:
    """Rows of both tables in one, named by ``dimension``; Type 1 rows have no version columns."""
    both = type2_rows.withColumn("dimension", F.lit("type2")).unionByName(
        type1_rows.withColumn("dimension", F.lit("type1")), allowMissingColumns=True
    )
    return both.select("dimension", *spec.type2_columns)


def load_from_csv(spark: SparkSession, snapshot_file: str, change_folder: str, null: str = "") -> DataFrame:
    """Both dimensions loaded from a CSV export and a folder of CSV change files, as :func:`jobs.load_csv` does."""
    store = _store(spark, "csv_load")
    jobs.load_csv(store, snapshot_file, change_folder, null=null)
    return _both_dimensions(store.read("type1"), store.read("type2"))


def dimensions_from_feed(spark: SparkSession, root: str) -> DataFrame:
    """Both dimensions built from the change feed alone, starting with empty tables."""
    store = _store(spark, "from_feed")
    changes = feed(spark, root)
    # Type 1 refuses missing keys before anything is written, so it goes first.
    return _both_dimensions(jobs.run_type1(store, changes), jobs.run_type2(store, changes))


def scd1_apply_with_hash(spark: SparkSession, root: str) -> DataFrame:
    """Type 1 with a stored hash of the attributes, leaving customers with an equal hash untouched."""
    snap, stage = snapshot(spark, root), _kept_stage(spark, root)
    require_unique_keys(snap)
    type1.require_no_null_key_upsert(stage)
    store = DimensionStore(spark, new_run_dir(spark, "scd1_hash"), type1.hashed_spec())
    seeded = type1.with_hash(snap).select(store.spec.type1_columns)
    store.commit("initialize", type1=seeded, restart=True, size=snap.count())
    store.commit("type1", type1=type1.apply_changed(store.read("type1"), stage))
    return store.read("type1").select(*spec.type1_columns, type1.ATTR_HASH)


def scd2_apply_increment(spark: SparkSession, root: str) -> DataFrame:
    """The versions that a run of the feed over the stored history opens or closes.

    The history is stored once.  The run adds the versions that it closes to the finished
    ones and leaves those as they are.
    """
    target, store = history(spark, root), _store(spark, "scd2_increment")
    before = store.commit("initialize", type2=target, restart=True, size=target.count())
    jobs.run_type2(store, feed(spark, root))
    return store.touched_versions(before)


def scd2_sync_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The existing history brought in line with the snapshot, for sources without a change feed."""
    target, snap = history(spark, root), snapshot(spark, root)
    require_unique_keys(snap)
    store = _store(spark, "scd2_sync")
    stage = changes_from_snapshot(target, snap, ts_literal(SNAPSHOT_TIME))
    store.commit("sync", type2=type2.apply(target, stage))
    return store.read("type2")


def scd2_repair_history(spark: SparkSession, root: str) -> DataFrame:
    """The existing history without overlapping versions; those left out go to a table of their own."""
    versions = history(spark, root)
    store = _store(spark, "scd2_repair")
    store.commit("repair", type2=repair.without_overlaps(versions))
    repaired = store.read("type2")
    versions.join(repaired, spec.surrogate_id, "left_anti").write.parquet(f"{store.root}/set_aside")
    return repaired


def scd2_compact_history(spark: SparkSession, root: str) -> DataFrame:
    """The existing history with adjacent versions of equal attributes merged."""
    store = _store(spark, "scd2_compact")
    store.commit("compact", type2=repair.compact(history(spark, root)))
    return store.read("type2")


def attribute_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Which attribute of which customer changed when, from what to what."""
    return repair.attribute_changes(history(spark, root))


def bitemporal_history(spark: SparkSession, root: str) -> DataFrame:
    """Customer states by when they were true and when the warehouse knew of them."""
    changes = bitemporal.known_changes(
        feed(spark, root), files(spark, root), snapshot(spark, root), ts_literal(SNAPSHOT_TIME)
    )
    return bitemporal.bitemporal(changes)


def revenue_by_city_then_and_now(spark: SparkSession, root: str) -> DataFrame:
    """Sales by the city where customers lived when buying, and by the city where they live now."""
    now = snapshot(spark, root).select(spec.key, F.col("city").alias("city_now"))
    sold = scd2_point_in_time_join(spark, root).withColumnRenamed("city", "city_then").join(now, spec.key, "left")
    return reconcile.amounts_then_and_now(sold, "city_then", "city_now", "amount_cents", "city")


# ---- fact tables and erasure ----------------------------------------------------------

def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sales_fact_load(spark: SparkSession, root: str) -> DataFrame:
    """All sales keyed by customer version, as a new fact table.

    Sales without a valid version get a placeholder version of their customer.  The dimension
    is written with these placeholders beside the fact table.
    """
    store, versions = _store(spark, "sales_fact"), history(spark, root)
    keyed = facts.join_valid_versions(sales(spark, root), versions, "sold_at", [spec.surrogate_id])
    keyed = _written(keyed, f"{store.root}/keyed_sales")
    placeholders = _written(facts.placeholder_versions(keyed, versions), f"{store.root}/placeholders")
    store.commit("placeholders", type2=versions.unionByName(placeholders))
    fact = facts.with_placeholders(keyed, placeholders)
    columns = ["sale_id", spec.surrogate_id, "sold_at", "amount_cents", "is_placeholder"]
    return _written(fact.select(*columns), f"{store.root}/sales")


def customer_month_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's valid version at every month's end, with the month's sales and those to date.

    Stored by month, so a report on some months reads only those.
    """
    rows = facts.month_snapshots(sales(spark, root), history(spark, root), "sold_at", "amount_cents", *SNAPSHOT_MONTHS)
    out = f"{new_run_dir(spark, 'month_snapshot')}/months"
    rows.hint("rebalance", "month").write.partitionBy("month").parquet(out)
    return spark.read.schema(rows.schema).parquet(out).select(*rows.columns)


def erase_deleted_customers(spark: SparkSession, root: str) -> DataFrame:
    """The existing history after the whole feed, without the personal data of deleted customers.

    Their names, addresses and cities are erased from the feed and the history before anything
    is written, so no table, checkpoint or stage of this job ever holds them.
    """
    store, changes, versions = _store(spark, "erasure"), feed(spark, root), history(spark, root)
    deleted = _written(erasure.deleted_keys(changes, snapshot(spark, root), versions), f"{store.root}/deleted")
    erased_feed = _written(erasure.erase(changes, deleted), f"{store.root}/changes")
    stage = _written(stage_feed(erased_feed), f"{store.root}/stage")
    store.commit("erasure", type2=type2.apply(erasure.erase(versions, deleted), stage))
    return store.read("type2")
