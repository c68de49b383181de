"""Type 1 maintenance: overwrite attributes, insert new keys, hard-delete.

The target is recomputed, never mutated: one full outer join of the target with
the actionable stage rows (``I``, ``U`` and ``D``, compared exactly) yields every
surviving row.  Both sides have at most one row per key, so the join has no hot
key; Spark and adaptive execution choose the join algorithm.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimsmith.functions.columns import is_op
from dimsmith.operators.keys import KeyViolation, require_unique_keys
from dimsmith.spec import CUSTOMER, DimensionSpec


def seed(snapshot: DataFrame, spec: DimensionSpec = CUSTOMER, validate: bool = True) -> DataFrame:
    """The snapshot unchanged as a Type 1 table; raises on a NULL or repeated key."""
    if validate:
        require_unique_keys(snapshot, spec)
    return snapshot.select(*spec.type1_columns)


def upserts(stage: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Staged inserts and updates, the rows a Type 1 merge writes."""
    return stage.filter(is_op(spec.insert_code, spec) | is_op(spec.update_code, spec))


def deletes(stage: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Staged deletes."""
    return stage.filter(is_op(spec.delete_code, spec))


def require_no_null_key_upsert(stage: DataFrame, spec: DimensionSpec = CUSTOMER) -> None:
    """A staged insert or update without a key cannot be written to a Type 1 table."""
    if upserts(stage, spec).filter(F.col(spec.key).isNull()).limit(1).count():
        raise KeyViolation(f"a staged insert or update has a NULL {spec.key}")


def deleted_rows(target: DataFrame, stage: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Target rows that a staged delete removes (a semi join; a NULL key matches nothing)."""
    return target.join(deletes(stage, spec).select(spec.key), spec.key, "left_semi")


def delete(target: DataFrame, stage: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Target rows without a staged delete (an anti join, safe with NULL keys)."""
    return target.join(deletes(stage, spec).select(spec.key), spec.key, "left_anti")


def merge_match(target: DataFrame, stage: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Keys of the target and of staged upserts, flagged by the side they occur on."""
    t = target.select(spec.key, F.lit(True).alias("__t")).alias("t")
    s = upserts(stage, spec).select(spec.key, F.lit(True).alias("__s")).alias("s")
    j = t.join(s, F.col(f"t.{spec.key}") == F.col(f"s.{spec.key}"), "full_outer")
    return j.select(
        F.coalesce(F.col(f"t.{spec.key}"), F.col(f"s.{spec.key}")).alias(spec.key),
        F.coalesce(F.col("t.__t"), F.lit(False)).alias("in_target"),
        F.coalesce(F.col("s.__s"), F.lit(False)).alias("in_changes"),
    )


def _merge(target: DataFrame, changes: DataFrame, spec: DimensionSpec, apply_deletes: bool) -> DataFrame:
    t = target.select(*spec.type1_columns, F.lit(True).alias("__t")).alias("t")
    s = changes.select(
        spec.key, *spec.attributes, spec.op, spec.created_at, spec.updated_at, F.lit(True).alias("__s")
    ).alias("s")
    j = t.join(s, F.col(f"t.{spec.key}") == F.col(f"s.{spec.key}"), "full_outer")
    has_t = F.col("t.__t").isNotNull()
    has_s = F.col("s.__s").isNotNull()
    keep = ~is_op(spec.delete_code, spec, "s") if apply_deletes else F.lit(True)
    out = [F.when(has_t, F.col(f"t.{spec.key}")).otherwise(F.col(f"s.{spec.key}")).alias(spec.key)]
    out += [F.when(has_s, F.col(f"s.{a}")).otherwise(F.col(f"t.{a}")).alias(a) for a in spec.attributes]
    out += [
        F.when(has_t, F.col(f"t.{spec.created_at}")).otherwise(F.col(f"s.{spec.created_at}")).alias(spec.created_at),
        F.when(has_s, F.col(f"s.{spec.updated_at}")).otherwise(F.col(f"t.{spec.updated_at}")).alias(spec.updated_at),
    ]
    return j.filter(keep).select(*out)


def upsert(target: DataFrame, stage: DataFrame, spec: DimensionSpec = CUSTOMER, check: bool = True) -> DataFrame:
    """Merge staged inserts and updates: matched rows take the staged attributes and
    ``updated_at`` (NULLs included) and keep ``created_at``; unmatched rows are inserted.
    Deletes are not applied here."""
    if check:
        require_no_null_key_upsert(stage, spec)
    return _merge(target, upserts(stage, spec), spec, apply_deletes=False)


def actionable(stage: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Staged rows whose op is exactly ``I``, ``U`` or ``D``."""
    return stage.filter(
        is_op(spec.insert_code, spec) | is_op(spec.update_code, spec) | is_op(spec.delete_code, spec)
    )


def apply(
    target: DataFrame,
    stage: DataFrame,
    spec: DimensionSpec = CUSTOMER,
    check: bool = True,
) -> DataFrame:
    """Apply one stage to a Type 1 table: delete, overwrite and insert.

    ``stage`` must hold at most one row per key (use :func:`stage_changes`).  Any
    op other than exactly ``I``, ``U`` or ``D`` changes nothing.  Raises
    :class:`KeyViolation` if a staged insert or update has no key.
    """
    if check:
        require_no_null_key_upsert(stage, spec)
    return _merge(target, actionable(stage, spec), spec, apply_deletes=True)


ATTR_HASH = "attr_hash"


def hashed_spec(spec: DimensionSpec = CUSTOMER) -> DimensionSpec:
    """``spec`` of a Type 1 table that also stores the hash of its attributes."""
    return replace(spec, attributes=(*spec.attributes, ATTR_HASH))


def with_hash(rows: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """``rows`` with ``attr_hash``, equal exactly where all attributes are.

    The attributes are hashed as JSON, which keeps them apart and leaves NULL ones out.
    """
    return rows.withColumn(ATTR_HASH, F.sha2(F.to_json(F.struct(*spec.attributes)), 256))


def apply_changed(target: DataFrame, stage: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """:func:`apply` for a table with ``attr_hash`` that leaves rows with an equal hash untouched."""
    require_no_null_key_upsert(stage, spec)
    staged = with_hash(stage, spec)
    changed = upserts(staged, spec).join(target.select(spec.key, ATTR_HASH), [spec.key, ATTR_HASH], "left_anti")
    changes = changed.unionByName(deletes(staged, spec))
    return apply(target, changes, hashed_spec(spec), check=False)
