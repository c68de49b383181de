"""Applying a sequence of batches in one pass.

Scheduled loads apply one batch (one change file) after another, each staged on
its own: one row per key per batch, the key's newest change within that batch.
Running one job per batch would rewrite the whole dimension once per file.
Instead, the per-batch stages of all files are computed in one aggregation, and
the final state follows from each key's short sequence of staged rows (at most
one per batch), so the dimension is read and written once.

* **Type 1.** A key's last valid staged row decides: ``D`` removes it, ``I`` or
  ``U`` writes its attributes and ``updated_at``.  ``created_at`` is kept from the
  row that was live before, so it comes from the target when the key was never
  deleted in the sequence, and otherwise from the first insert or update after
  its last delete.  A batch whose stage holds an insert or update with a NULL key
  fails, so the sequence stops before it, as the scheduled runs would.
* **Type 2.** Each batch's stage is one step of
  :func:`dimsmith.operators.replay.apply_steps`; new versions are numbered batch
  by batch, within a batch updates first, then inserts, each by key.

The batch order is given as a small frame of (batch name, position), for example
the change files by name or by landing time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimsmith.functions.columns import change_order, is_op
from dimsmith.operators.replay import apply_steps
from dimsmith.spec import CUSTOMER, DimensionSpec

STEP = "__step"


def stage_per_batch(feed: DataFrame, order: DataFrame, batch_col: str, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """The stage of every batch: newest row per (key, batch), with the batch position.

    ``order`` has columns ``batch_col`` and ``__step``; rows of batches it does not
    list are dropped.  The reduction is a map-side combined aggregate, so a hot
    key costs at most one row per batch after it.
    """
    ranked = [c for c in change_order(spec) if c != batch_col]  # which is the same for all rows of a batch
    rest = [c for c in spec.stage_columns if c != spec.key and c not in ranked]
    newest = F.max(F.struct(*[F.col(c) for c in ranked + rest])).alias("__newest")
    listed = feed.join(order.select(batch_col, STEP), batch_col, "inner")
    reduced = listed.groupBy(spec.key, STEP).agg(newest)
    return reduced.select(
        spec.key, STEP, *[F.col(f"__newest.{c}").alias(c) for c in spec.stage_columns if c != spec.key]
    )


def first_key_error(staged: DataFrame, spec: DimensionSpec = CUSTOMER) -> int | None:
    """Position of the first batch whose stage has an insert or update with a NULL key."""
    upsert = is_op(spec.insert_code, spec) | is_op(spec.update_code, spec)
    row = staged.filter(F.col(spec.key).isNull() & upsert).agg(F.min(STEP)).first()
    return None if row[0] is None else int(row[0])


def _valid(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    return staged.filter(
        is_op(spec.insert_code, spec) | is_op(spec.update_code, spec) | is_op(spec.delete_code, spec)
    )


def type1_apply_staged(target: DataFrame, staged: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """The Type 1 table after the per-batch stages ``staged`` (with ``__step``), in step order."""
    steps = _valid(staged.filter(F.col(spec.key).isNotNull()), spec)

    is_delete = is_op(spec.delete_code, spec)
    whole_key = Window.partitionBy(spec.key)
    steps = steps.withColumn("__last_delete", F.max(F.when(is_delete, F.col(STEP))).over(whole_key))
    after_delete = F.col(STEP) > F.coalesce(F.col("__last_delete"), F.lit(-1))
    payload = F.struct(spec.op, *spec.attributes, spec.updated_at)
    per_key = steps.groupBy(spec.key).agg(
        F.max_by(payload, F.col(STEP)).alias("__last"),
        F.max("__last_delete").alias("__last_delete"),
        F.min_by(F.col(spec.created_at), F.when(after_delete & ~is_delete, F.col(STEP))).alias("__live_created"),
    )

    t, c = target.alias("t"), per_key.alias("c")
    j = t.join(c, F.col(f"t.{spec.key}") == F.col(f"c.{spec.key}"), "full_outer")
    changed = F.col(f"c.{spec.key}").isNotNull()
    keep = ~changed | (F.col("c.__last").getField(spec.op) != F.lit(spec.delete_code))
    was_live = F.col(f"t.{spec.key}").isNotNull() & F.col("c.__last_delete").isNull()
    out = []
    for col in spec.type1_columns:
        if col == spec.key:
            out.append(F.coalesce(F.col(f"t.{col}"), F.col(f"c.{col}")).alias(col))
        elif col == spec.created_at:
            value = F.when(was_live, F.col(f"t.{col}")).otherwise(F.col("c.__live_created"))
            out.append(F.when(changed, value).otherwise(F.col(f"t.{col}")).alias(col))
        else:
            out.append(F.when(changed, F.col("c.__last").getField(col)).otherwise(F.col(f"t.{col}")).alias(col))
    return j.filter(keep).select(*out)


def type2_apply_staged(
    target: DataFrame, staged: DataFrame, spec: DimensionSpec = CUSTOMER, start_id: int | None = None
) -> DataFrame:
    """The Type 2 table after the per-batch stages ``staged`` (with ``__step``), in step order."""
    steps = _valid(staged, spec)
    updates_first = F.when(is_op(spec.update_code, spec), F.lit(0)).otherwise(F.lit(1)).alias("__grp")
    steps = steps.withColumn("__grp", updates_first)
    id_order = [F.col(STEP).asc(), F.col("__grp").asc(), F.col(spec.key).asc_nulls_last()]
    return apply_steps(target, steps, [F.col(STEP)], id_order, [STEP, "__grp"], [spec.key, STEP], spec, start_id)


def batches_by_name(feed: DataFrame, batch_col: str) -> DataFrame:
    """Batch order by name: every distinct ``batch_col`` value with its position."""
    names = feed.select(batch_col).filter(F.col(batch_col).isNotNull()).distinct()
    return names.withColumn(STEP, F.row_number().over(Window.orderBy(batch_col)) - 1)


def batches_by_landing(register: DataFrame, batch_col: str, landed_col: str) -> DataFrame:
    """Batch order by landing time, then name, from a register of landed files."""
    w = Window.orderBy(F.col(landed_col).asc_nulls_last(), F.col(batch_col).asc())
    return register.select(batch_col, landed_col).withColumn(STEP, F.row_number().over(w) - 1)
