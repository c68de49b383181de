"""Type 2 variants beyond one apply per batch: replay safeguards and full history.

``safe_apply`` guards an apply against replays: stale changes are dropped and an
insert for a customer that is already open acts as an update, so applying the
same stage twice changes nothing the second time.

``full_history`` applies every distinct change one at a time instead of only each
key's latest change per batch, so intermediate versions survive.  It is computed
in one pass, not change by change: after an update only versions with its attributes are
open, and after a delete none.  So whether an update opens a version depends on the update or
delete before it and on the inserts since, and a version closes at the first later delete or
update to other attributes.  Windows over each key's changes find both.

Long sequences of changes are cut at some of their updates and deletes, so that several tasks
share a hot key.  The change at a cut also begins the next stretch, which so knows what is open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimsmith.functions.columns import is_op
from dimsmith.operators import type2
from dimsmith.operators.keys import assign_ids, largest_id
from dimsmith.spec import CUSTOMER, DimensionSpec

#: Updates and deletes of a key between two cuts, on average.
STRETCH = 1 << 17


def safe_stage(target: DataFrame, stage: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """The stage with replay safeguards applied.

    A row is dropped when its event time is NULL, or earlier than the latest
    ``effective_from`` among its key's versions (keys without versions and the NULL
    key are never stale).  An ``I`` whose key has an open version becomes a ``U``.
    """
    per_key = target.filter(F.col(spec.key).isNotNull()).groupBy(spec.key).agg(
        F.max(spec.effective_from).alias("__last_from"),
        F.max(F.col(spec.is_current).eqNullSafe(F.lit(True)).cast("int")).alias("__open"),
    )
    j = stage.join(per_key, spec.key, "left")
    ts = F.col(spec.event_time)
    stale = ts.isNull() | F.coalesce(ts < F.col("__last_from"), F.lit(False))
    as_update = is_op(spec.insert_code, spec) & F.coalesce(F.col("__open") == 1, F.lit(False))
    op = F.when(as_update, F.lit(spec.update_code)).otherwise(F.col(spec.op))
    return j.filter(~stale).withColumn(spec.op, op).select(*stage.columns)


def safe_apply(target: DataFrame, stage: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Type 2 apply with replay safeguards (see :func:`safe_stage`)."""
    return type2.apply(target, safe_stage(target, stage, spec), spec)


def distinct_changes(feed: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """One row per log position: redeliveries collapse to the copy from the greatest file.

    A map-side combined aggregation, so a change delivered many times costs one
    row per input partition in the shuffle.
    """
    others = [c for c in feed.columns if c not in (spec.change_seq, spec.source_file)]
    best = F.max(F.struct(spec.source_file, *others)).alias("__c")
    g = feed.groupBy(spec.change_seq).agg(best)
    return g.select(*[F.col(f"__c.{c}").alias(c) if c != spec.change_seq else F.col(c) for c in feed.columns])


def _same(state: str, spec: DimensionSpec) -> Column:
    """Whether the struct ``state`` is an update to the attributes of its row."""
    same = F.col(f"{state}.{spec.op}") == F.lit(spec.update_code)
    for x in spec.attributes:
        same = same & F.col(x).eqNullSafe(F.col(f"{state}.{x}"))
    return F.coalesce(same, F.lit(False))


def full_history(seed: DataFrame, feed: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """``seed`` after applying every distinct change of ``feed`` as its own batch.

    Changes run in ascending event time (NULL last), then log position; each
    opened version takes the next id in that order.  Ops other than exactly
    ``I``, ``U`` or ``D`` do nothing; a NULL key opens on ``I`` and ``U`` and
    matches nothing.
    """
    I, U, D = (is_op(c, spec) for c in spec.op_codes)
    changes = distinct_changes(feed, spec).filter(I | U | D)
    order = [F.col(spec.event_time).isNull(), F.col(spec.event_time), F.col(spec.change_seq)]
    return apply_steps(seed, changes, order, order, [spec.change_seq], [spec.change_seq], spec)


def apply_steps(
    seed: DataFrame,
    steps: DataFrame,
    step_order: list[Column],
    id_order: list[Column],
    carry: list[str],
    step_id: list[str],
    spec: DimensionSpec = CUSTOMER,
    start_id: int | None = None,
) -> DataFrame:
    """``seed`` after applying ``steps`` one after another, each as a batch of one row per key.

    ``steps`` holds only ``I``, ``U`` and ``D`` rows, each identified by the columns ``step_id``;
    ``step_order`` are the values that order the steps of one key, ascending (a total order within
    the key), and ``id_order`` orders all opened versions for numbering.  ``carry`` names the extra
    columns of ``steps`` that the two orders use.  New ids start at ``start_id``, by default one
    more than the largest of ``seed``.
    """
    key, ts = spec.key, spec.event_time
    if start_id is None:
        start_id = largest_id(seed, spec.surrogate_id) + 1
    # Updates and deletes decide what stays open; a missing key matches nothing.
    decides = F.col(key).isNotNull() & (is_op(spec.update_code, spec) | is_op(spec.delete_code, spec))

    cut = decides & (F.pmod(F.xxhash64(*step_id), F.lit(STRETCH)) == 0)
    moment = F.struct(*[c.alias(f"m{i}") for i, c in enumerate(step_order)])
    cuts = steps.filter(cut).groupBy(key).agg(F.collect_list(moment).alias("__cuts"))
    stretch = F.coalesce(F.array_size(F.filter("__cuts", lambda c: c < moment)).cast("long"), F.lit(0))
    stretch = F.when(F.col(key).isNull(), F.xxhash64(*step_id)).otherwise(stretch)
    again = F.explode(F.when(cut, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False))))
    columns = [key, *spec.attributes, spec.op, ts, spec.created_at, spec.updated_at, *carry]
    changes = steps.join(F.broadcast(cuts), key, "left").select(*columns, stretch.alias("__stretch"), again.alias("__again"))
    changes = changes.withColumn("__stretch", F.col("__stretch") + F.col("__again").cast("long"))

    # Open versions of the seed come before all steps of their key.
    matched = type2._is_open(spec) & F.col(key).isNotNull()
    standing = seed.filter(matched).withColumnRenamed(spec.effective_from, ts).drop(spec.is_current)
    standing = standing.withColumns({"__stretch": F.lit(0).cast("long"), "__again": F.lit(False)})
    rows = standing.unionByName(changes, allowMissingColumns=True)

    of_key = Window.partitionBy(key, "__stretch")
    forward = of_key.orderBy(F.col(spec.op).isNotNull(), *step_order)
    earlier = forward.rowsBetween(Window.unboundedPreceding, -1)
    later = of_key.orderBy(F.col("__place").desc()).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select(
        "*",
        F.last(F.when(decides, F.struct(spec.op, *spec.attributes)), ignorenulls=True).over(earlier).alias("__before"),
        F.count(F.when(decides, 1)).over(earlier).alias("__decided"),
        F.row_number().over(forward).alias("__place"),
    )
    # A turn is a delete, or an update to other attributes than the one before it.
    turn = decides & ~(is_op(spec.update_code, spec) & _same("__before", spec))
    rows = rows.withColumn("__turn", F.last(F.when(turn, F.struct(F.col(ts).alias("at"))), ignorenulls=True).over(later))
    decision = F.struct(spec.op, *spec.attributes, F.struct(F.col(ts).alias("at")).alias("now"), F.col("__turn").alias("turn"))
    rows = rows.withColumn("__next", F.last(F.when(decides, decision), ignorenulls=True).over(later))
    end = F.when(_same("__next", spec), F.col("__next.turn")).otherwise(F.col("__next.now"))

    # An update opens no version where an equal one is open, from the update before it or from since then.
    equals = Window.partitionBy(key, "__stretch", "__decided", *spec.attributes)
    rows = rows.withColumn("__met", F.max(~decides).over(equals))
    found = F.col(key).isNotNull() & (_same("__before", spec) | F.col("__met"))
    opens = is_op(spec.insert_code, spec) | (is_op(spec.update_code, spec) & ~found)
    old = F.col(spec.op).isNull() | F.col("__again")
    rows = rows.filter(old | opens).select(
        spec.surrogate_id, key, *spec.attributes, ts, spec.effective_to, spec.created_at, spec.updated_at, *carry,
        "__stretch", "__again", old.alias("__old"), end.alias("__end"), F.when(F.col("__again"), F.col("__turn")).alias("__turn"),
    )
    rows = assign_ids(rows, [F.col("__old"), *id_order], start_id, "__id")

    # What is open at the end of a stretch closes at the first turn of the stretches after it.
    onwards = Window.partitionBy(key).orderBy(F.col("__stretch").desc()).rowsBetween(Window.unboundedPreceding, 0)
    turns = rows.filter("__again").select(
        key, (F.col("__stretch") - 1).alias("__stretch"), F.last("__turn", ignorenulls=True).over(onwards).alias("__then")
    )
    rows = rows.filter("NOT __again").join(F.broadcast(turns), [key, "__stretch"], "left")
    rows = rows.withColumn("__end", F.coalesce("__end", "__then"))
    shut = F.col("__end").isNotNull()
    values = {
        spec.surrogate_id: F.when(F.col("__old"), F.col(spec.surrogate_id)).otherwise(F.col("__id")),
        spec.effective_from: F.col(ts),
        spec.effective_to: F.when(shut, F.col("__end.at")).otherwise(F.col(spec.effective_to)),
        spec.updated_at: F.when(shut, F.col("__end.at")).otherwise(F.col(spec.updated_at)),
        spec.is_current: ~shut,
    }
    versions = rows.select(*[values.get(c, F.col(c)).alias(c) for c in spec.type2_columns])
    return versions.unionByName(seed.filter(~matched).select(*spec.type2_columns))
