"""Dimension jobs: initialise, apply a feed once, apply it file by file.

Every job writes its tables to new folders of a :class:`DimensionStore` and records the run
only after the write succeeded, so a failed run leaves the previous state intact.
Validation (NULL or repeated keys) happens before anything is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimsmith.operators import batches, type1, type2
from dimsmith.operators.changes import stage_changes
from dimsmith.operators.keys import require_unique_keys
from dimsmith.sources.store import DimensionStore
from dimsmith.sources.tables import read_change_csv, read_snapshot_csv
from dimsmith.spec import CUSTOMER, DimensionSpec


@dataclass
class InitCounts:
    snapshot_rows: int
    type1_rows: int
    type2_rows: int


def seed(
    store: DimensionStore, snapshot: DataFrame, kinds: tuple[str, ...] = ("type1", "type2"), spec: DimensionSpec = CUSTOMER
) -> int:
    """Discard the store's state and seed the given dimensions from ``snapshot``; returns its rows.

    The keys are validated first; on a NULL or repeated key nothing is written.
    Surrogate ids restart at 1.
    """
    require_unique_keys(snapshot, spec)
    rows = snapshot.count()
    seeds = {"type1": type1.seed, "type2": type2.seed}
    store.commit("initialize", restart=True, size=rows, **{k: seeds[k](snapshot, spec, validate=False) for k in kinds})
    return rows


def initialize(store: DimensionStore, snapshot: DataFrame, spec: DimensionSpec = CUSTOMER) -> InitCounts:
    """:func:`seed` both dimensions and count what was written."""
    rows = seed(store, snapshot, spec=spec)
    return InitCounts(rows, store.read("type1").count(), store.read("type2").count())


def staged(feed: DataFrame, spec: DimensionSpec, buckets: int) -> DataFrame:
    """The stage of ``feed``, kept for the joins that read it and placed as the dimension's buckets are."""
    return stage_changes(feed, spec).repartition(buckets, spec.key).persist(StorageLevel.MEMORY_AND_DISK)


def run_type1(
    store: DimensionStore, feed: DataFrame, spec: DimensionSpec = CUSTOMER, files: list[str] | None = None
) -> DataFrame:
    """Stage ``feed`` and apply it once to the stored Type 1 table.

    A staged insert or update without a key fails the run before anything is
    written.  A store without a table counts as an empty dimension.  Returns the new table.
    """
    stage = staged(feed, spec, store.buckets)
    try:
        store.commit("type1", type1=type1.apply(store.read_or_empty("type1"), stage, spec), files=files)
    finally:
        stage.unpersist()
    return store.read("type1")


def run_type2(
    store: DimensionStore,
    feed: DataFrame,
    spec: DimensionSpec = CUSTOMER,
    files: list[str] | None = None,
    stage: DataFrame | None = None,
) -> DataFrame:
    """Stage ``feed`` and apply it once to the stored Type 2 table.

    Reads and writes the open versions alone: those that the run closes are added to the
    finished ones, which stay as they are.  The next free id comes from the last run.
    A caller that applies a feed several times can pass its ``stage`` (see :func:`staged`),
    and releases it afterwards.
    """
    changes = staged(feed, spec, store.buckets) if stage is None else stage
    try:
        last = store.latest()
        new = type2.apply(store.open_versions(), changes, spec, last.next_id if last else 1, store.buckets)
        store.commit("type2", type2=new, files=files)
    finally:
        if stage is None:
            changes.unpersist()
    return store.read("type2")


def seed_and_apply(
    store: DimensionStore,
    snapshot: DataFrame,
    feed: DataFrame,
    kinds: tuple[str, ...] = ("type1", "type2"),
    spec: DimensionSpec = CUSTOMER,
) -> None:
    """Seed the given dimensions from ``snapshot`` and apply ``feed`` once to each.

    The feed is staged once.  A key error in the snapshot, or in the stage if Type 1 is among
    the dimensions, fails before anything is written.
    """
    require_unique_keys(snapshot, spec)
    stage = stage_changes(feed, spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if "type1" in kinds:
            type1.require_no_null_key_upsert(stage, spec)
        seed(store, snapshot, kinds, spec)
        changes, new = stage.repartition(store.buckets, spec.key), {}
        if "type1" in kinds:
            new["type1"] = type1.apply(store.read("type1"), changes, spec, check=False)
        if "type2" in kinds:
            new["type2"] = type2.apply(store.open_versions(), changes, spec, store.latest().next_id, store.buckets)
        store.commit("apply", **new)
    finally:
        stage.unpersist()


def load_csv(
    store: DimensionStore,
    snapshot: str,
    changes: str,
    pattern: str = "customers_cdc*.csv",
    null: str = "",
    spec: DimensionSpec = CUSTOMER,
) -> None:
    """The whole load from delivered CSV files: seed both dimensions and apply all changes to each.

    ``snapshot`` is the source export and ``changes`` the folder whose files named like ``pattern``
    hold the change log, each with a header.  A file whose columns differ, a value that does not
    parse and a key error fail the load before either dimension is written.
    """
    spark = store.spark
    export = read_snapshot_csv(spark, snapshot, spec, line_breaks=True, null=null).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        feed = read_change_csv(spark, changes, pattern, spec, with_log_columns=True, line_breaks=True, null=null)
        seed_and_apply(store, export, feed, spec=spec)
    finally:
        export.unpersist()


def apply_by_file(
    store: DimensionStore,
    feed: DataFrame,
    kind: str,
    order: DataFrame | None = None,
    spec: DimensionSpec = CUSTOMER,
    files_per_run: int | None = None,
) -> DataFrame:
    """One incremental run per change file, in the given order (default: by name).

    The result equals staging each file on its own and applying it to the previous
    file's result.  A run takes ``files_per_run`` files, or all that are left, in one pass (see
    :mod:`dimsmith.operators.batches`) and is recorded together with their names.  Files
    already recorded are skipped, so a stopped job resumes with the first file not yet
    applied and never applies one twice.  A Type 1 key error stops the sequence before the
    file that causes it.

    ``order`` has the columns ``source_file`` and ``__step`` (see
    :func:`batches.batches_by_name` and :func:`batches.batches_by_landing`).
    """
    if kind not in ("type1", "type2"):
        raise ValueError("kind must be 'type1' or 'type2'")
    order = order if order is not None else batches.batches_by_name(feed, spec.source_file)
    order = order.select(spec.source_file, batches.STEP).join(store.applied_files(kind), spec.source_file, "left_anti")
    # The order lists files, not rows: a few thousand names at most.
    todo = order.orderBy(batches.STEP).collect()
    size = files_per_run or max(len(todo), 1)
    for at in range(0, len(todo), size):
        if not _apply_files(store, feed, kind, todo[at : at + size], spec):
            break
    return store.read_or_empty(kind)


def _apply_files(store: DimensionStore, feed: DataFrame, kind: str, files: list, spec: DimensionSpec) -> bool:
    """Apply the listed files in one run; False if a key error stopped it before the last."""
    order = feed.sparkSession.createDataFrame(files, f"{spec.source_file} string, {batches.STEP} int")
    stages = batches.stage_per_batch(feed, F.broadcast(order), spec.source_file, spec)
    names = [name for name, _ in files]
    if kind == "type2":
        last = store.latest()
        rows = batches.type2_apply_staged(store.open_versions(), stages, spec, last.next_id if last else 1)
        store.commit(kind, files=names, type2=rows)
        return True
    stages = stages.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stop, applied = batches.first_key_error(stages, spec), stages
        if stop is not None:
            names = [name for name, step in files if step < stop]
            applied = stages.filter(F.col(batches.STEP) < stop)
        if names:
            store.commit(kind, files=names, type1=batches.type1_apply_staged(store.read_or_empty("type1"), applied, spec))
        return len(names) == len(files)
    finally:
        stages.unpersist()
