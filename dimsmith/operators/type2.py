"""Type 2 maintenance: close changed or deleted versions, open new ones.

One apply of a stage (one row per key) follows two rules over the *old* target:

* **close** an open version when its key's staged op is ``D``, or ``U`` with any
  tracked attribute different (exactly; NULL equals NULL).  ``effective_to`` and
  ``updated_at`` become the staged ``change_ts``, ``is_current`` false;
* **open** a version for every staged ``I`` (even when the key is open) and for
  every staged ``U`` whose key has no open version equal to it.

Any other op does nothing, a NULL key matches nothing but can open, and no row is
ever removed.  New ids follow the largest existing one: versions opened by ``U``
first, then by ``I``, each by ascending key with NULL last.

Closed history bypasses both joins.  Closing is one left join of the open versions
to the stage (at most one stage row per key); the equality test for ``U`` is an
anti join of the stage against the keys that have an equal open version.  All joins are
on the key, so a target that is bucketed by it is not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimsmith.functions.columns import attributes_differ, is_op
from dimsmith.operators.keys import assign_ids, largest_id, require_unique_keys
from dimsmith.spec import CUSTOMER, DimensionSpec


def _is_open(spec: DimensionSpec, side: str | None = None) -> Column:
    name = f"{side}.{spec.is_current}" if side else spec.is_current
    return F.col(name).eqNullSafe(F.lit(True))


def current(target: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Open versions (``is_current`` true), all columns unchanged."""
    return target.filter(_is_open(spec))


def closed(target: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Versions that are not open; no apply ever changes them."""
    return target.filter(~_is_open(spec))


def _versions_from_changes(changes: DataFrame, spec: DimensionSpec) -> DataFrame:
    """New open versions carrying the staged attributes and audit times."""
    return changes.select(
        spec.key,
        *spec.attributes,
        F.col(spec.event_time).alias(spec.effective_from),
        F.lit(None).cast("timestamp_ntz").alias(spec.effective_to),
        F.lit(True).alias(spec.is_current),
        spec.created_at,
        spec.updated_at,
    )


def seed(snapshot: DataFrame, spec: DimensionSpec = CUSTOMER, validate: bool = True) -> DataFrame:
    """One open version per snapshot row, valid from its ``created_at``, ids 1..n by key."""
    if validate:
        require_unique_keys(snapshot, spec)
    versions = snapshot.select(
        spec.key,
        *spec.attributes,
        F.col(spec.created_at).alias(spec.effective_from),
        F.lit(None).cast("timestamp_ntz").alias(spec.effective_to),
        F.lit(True).alias(spec.is_current),
        spec.created_at,
        spec.updated_at,
    )
    numbered = assign_ids(versions, [F.col(spec.key).asc_nulls_last()], 1, spec.surrogate_id)
    return numbered.select(*spec.type2_columns)


# ---- pairings of open versions with staged changes ---------------------------

def _open_with_stage(target: DataFrame, stage: DataFrame, code: str, spec: DimensionSpec) -> DataFrame:
    """Open versions paired with their key's staged row of one op (inner join)."""
    t = current(target, spec).alias("t")
    s = stage.filter(is_op(code, spec)).alias("s")
    return t.join(s, F.col(f"t.{spec.key}") == F.col(f"s.{spec.key}"), "inner")


def detect_changes(target: DataFrame, stage: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Each open version meeting a staged update, flagged when the update changes it."""
    j = _open_with_stage(target, stage, spec.update_code, spec)
    return j.select(
        F.col(f"t.{spec.surrogate_id}").alias(spec.surrogate_id),
        F.col(f"t.{spec.key}").alias(spec.key),
        attributes_differ("t", "s", spec).alias("differs"),
    )


def join_changed_versions(target: DataFrame, stage: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Open versions that a staged update changes, with the time they close."""
    j = _open_with_stage(target, stage, spec.update_code, spec).filter(attributes_differ("t", "s", spec))
    return j.select(
        F.col(f"t.{spec.surrogate_id}").alias(spec.surrogate_id),
        F.col(f"t.{spec.key}").alias(spec.key),
        F.col(f"s.{spec.event_time}").alias(spec.event_time),
    )


def join_deleted_versions(target: DataFrame, stage: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Every open version of a key whose staged change is a delete, with the delete time."""
    j = _open_with_stage(target, stage, spec.delete_code, spec)
    return j.select(
        F.col(f"t.{spec.surrogate_id}").alias(spec.surrogate_id),
        F.col(f"t.{spec.key}").alias(spec.key),
        F.col(f"s.{spec.event_time}").alias(spec.event_time),
    )


def anti_join_current(target: DataFrame, stage: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Staged updates whose key has no open version at all (the NULL key included)."""
    open_keys = current(target, spec).select(spec.key)
    return stage.filter(is_op(spec.update_code, spec)).join(open_keys, spec.key, "left_anti")


# ---- the four steps -----------------------------------------------------------

def _close(
    target: DataFrame, stage: DataFrame, spec: DimensionSpec, close_when
) -> DataFrame:
    """Every row of ``target``; open versions meeting ``close_when`` are closed."""
    t = current(target, spec).alias("t")
    s = stage.filter(is_op(spec.update_code, spec) | is_op(spec.delete_code, spec)).select(
        spec.key, *spec.attributes, spec.op, spec.event_time
    )
    j = t.join(s.alias("s"), F.col(f"t.{spec.key}") == F.col(f"s.{spec.key}"), "left")
    shut = F.coalesce(close_when(spec), F.lit(False))
    ts = F.col(f"s.{spec.event_time}")
    cols = []
    for c in spec.type2_columns:
        if c == spec.effective_to:
            cols.append(F.when(shut, ts).otherwise(F.col(f"t.{c}")).alias(c))
        elif c == spec.updated_at:
            cols.append(F.when(shut, ts).otherwise(F.col(f"t.{c}")).alias(c))
        elif c == spec.is_current:
            cols.append(F.when(shut, F.lit(False)).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            cols.append(F.col(f"t.{c}").alias(c))
    return j.select(*cols).unionByName(closed(target, spec).select(*spec.type2_columns))


def _changed(spec: DimensionSpec) -> Column:
    return is_op(spec.update_code, spec, "s") & attributes_differ("t", "s", spec)


def _deleted(spec: DimensionSpec) -> Column:
    return is_op(spec.delete_code, spec, "s")


def close_changed(target: DataFrame, stage: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Close the open versions that a staged update actually changes."""
    return _close(target, stage, spec, _changed)


def close_deleted(target: DataFrame, stage: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Close every open version of a key whose staged change is a delete; no tombstone."""
    return _close(target, stage, spec, _deleted)


def updates_without_equal_version(
    target: DataFrame, stage: DataFrame, spec: DimensionSpec = CUSTOMER
) -> DataFrame:
    """Staged updates whose key has no open version with equal attributes.

    Joins on the key alone, so a target that is bucketed by key stays where it is.
    """
    pairs = _open_with_stage(target, stage, spec.update_code, spec).select(
        F.col(f"t.{spec.key}").alias(spec.key), attributes_differ("t", "s", spec).alias("__differs")
    )
    equal = pairs.groupBy(spec.key).agg(F.bool_and("__differs").alias("__differs")).filter(~F.col("__differs"))
    return stage.filter(is_op(spec.update_code, spec)).join(equal.select(spec.key), spec.key, "left_anti")


def opened_versions(
    target: DataFrame,
    stage: DataFrame,
    spec: DimensionSpec = CUSTOMER,
    start_id: int | None = None,
) -> DataFrame:
    """The versions one apply opens, with ``op`` ('U' or 'I') and their new ids.

    Ids start at ``start_id``, by default one more than the target's largest.
    """
    u = _versions_from_changes(updates_without_equal_version(target, stage, spec), spec)
    i = _versions_from_changes(stage.filter(is_op(spec.insert_code, spec)), spec)
    new = u.withColumn("__grp", F.lit(0)).withColumn(spec.op, F.lit(spec.update_code)).unionByName(
        i.withColumn("__grp", F.lit(1)).withColumn(spec.op, F.lit(spec.insert_code))
    )
    if start_id is None:
        start_id = largest_id(target, spec.surrogate_id) + 1
    order = [F.col("__grp").asc(), F.col(spec.key).asc_nulls_last()]
    return assign_ids(new, order, start_id, spec.surrogate_id).drop("__grp")


def open_updated(target: DataFrame, stage: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """New versions for staged updates without an equal open version, ids after the target's."""
    new = _versions_from_changes(updates_without_equal_version(target, stage, spec), spec)
    start = largest_id(target, spec.surrogate_id) + 1
    return assign_ids(new, [F.col(spec.key).asc_nulls_last()], start, spec.surrogate_id).select(*spec.type2_columns)


def open_inserted(target: DataFrame, stage: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """New versions for every staged insert, numbered after those of :func:`open_updated`."""
    n_updated = updates_without_equal_version(target, stage, spec).count()
    new = _versions_from_changes(stage.filter(is_op(spec.insert_code, spec)), spec)
    start = largest_id(target, spec.surrogate_id) + n_updated + 1
    return assign_ids(new, [F.col(spec.key).asc_nulls_last()], start, spec.surrogate_id).select(*spec.type2_columns)


def _changed_or_deleted(spec: DimensionSpec) -> Column:
    return _changed(spec) | _deleted(spec)


def apply(
    target: DataFrame,
    stage: DataFrame,
    spec: DimensionSpec = CUSTOMER,
    start_id: int | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Apply one stage (one row per key) to a Type 2 table; returns the whole new table.

    With ``buckets``, opened versions are placed as a table with so many buckets holds them.
    """
    opened = opened_versions(target, stage, spec, start_id)
    if buckets:
        opened = opened.repartition(buckets, spec.key)
    return closed_or_kept(target, stage, spec).unionByName(opened.select(*spec.type2_columns))


def closed_or_kept(
    target: DataFrame, stage: DataFrame, spec: DimensionSpec = CUSTOMER
) -> DataFrame:
    """Every existing row after one apply's closes (changed by ``U`` or deleted by ``D``)."""
    return _close(target, stage, spec, _changed_or_deleted)


def increment(
    target: DataFrame, stage: DataFrame, spec: DimensionSpec = CUSTOMER, start_id: int | None = None
) -> DataFrame:
    """Only the versions that one apply touches, as they are afterwards, with ``change``:
    ``closed`` or ``opened``."""
    shut = closed(closed_or_kept(current(target, spec), stage, spec), spec)
    opened = opened_versions(target, stage, spec, start_id).select(*spec.type2_columns)
    return shut.withColumn("change", F.lit("closed")).unionByName(opened.withColumn("change", F.lit("opened")))


def with_increment(base: DataFrame, added: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """The whole table after an :func:`increment`, from the table before it and the increment."""
    replaced = added.filter("change = 'closed'").select(spec.surrogate_id)
    kept = base.join(replaced, spec.surrogate_id, "left_anti")
    return kept.select(*spec.type2_columns).unionByName(added.select(*spec.type2_columns))
