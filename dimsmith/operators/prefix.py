"""Running aggregates within a key that do not gather a hot key in one task.

A window partitioned by key sorts and scans all rows of a key in one task, so a
customer holding a third of the feed would hold a third of the work.  Here rows
are range-partitioned on (key, order), which splits a hot key over several
partitions, and checkpointed so the split is fixed.  Each (partition, key) piece
aggregates its own rows; a key has at most one piece per partition, so a window
over pieces gives what the key's earlier pieces carry in.  A row's running value
combines that carry with the running value inside its piece, which is bounded by
a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimsmith.operators.keys import positioned

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(how: str, carry: Column, within: Column) -> Column:
    if how == "sum":
        return (F.coalesce(carry, F.lit(0)) + F.coalesce(within, F.lit(0))).cast("bigint")
    # greatest and least skip NULLs, so a missing carry or an empty frame drops out.
    return F.greatest(carry, within) if how == "max" else F.least(carry, within)


def running_by_key(
    df: DataFrame,
    key: str,
    order: list[Column],
    value: str,
    out: str,
    how: str = "sum",
    exclusive: bool = False,
    following: tuple[str, str] | None = None,
) -> DataFrame:
    """``df`` with ``out``: ``how`` (sum, max or min) of ``value`` over the key's earlier rows.

    Rows up to and including this one, or only the earlier ones when ``exclusive``
    (then a key's first row gets 0 for a sum and NULL for max and min).  ``order``
    should be a total order within each key; tied rows take a fixed but unspecified
    order.  All NULL keys form one key.  ``following=(col, name)`` also adds the
    next row's ``col`` in the key as ``name`` (NULL on the key's last row), from
    the same pass.
    """
    agg = _AGG[how]
    tagged = positioned(df, [F.col(key).asc_nulls_last(), *order])
    heads = [F.min_by(following[0], "__pos").alias("__head")] if following else []
    pieces = tagged.groupBy("__pid", key).agg(agg(value).alias("__piece"), *heads)
    by_piece = Window.partitionBy(key).orderBy("__pid")
    next_head = [F.lead("__head").over(by_piece).alias("__next_head")] if following else []
    pieces = pieces.select(
        "__pid", key, agg("__piece").over(by_piece.rowsBetween(Window.unboundedPreceding, -1)).alias("__carry"),
        *next_head,
    )
    t, p = tagged.alias("t"), pieces.alias("p")
    same_piece = (F.col("t.__pid") == F.col("p.__pid")) & F.col(f"t.{key}").eqNullSafe(F.col(f"p.{key}"))
    joined = t.join(p, same_piece, "inner").select("t.*", "p.__carry", *(["p.__next_head"] if following else []))
    last = -1 if exclusive else 0
    in_piece = Window.partitionBy("__pid", key).orderBy("__pos")
    value_so_far = _combine(how, F.col("__carry"), agg(value).over(in_piece.rowsBetween(Window.unboundedPreceding, last)))
    outputs = [value_so_far.alias(out)]
    if following:
        # The last row of a piece continues in the key's next piece.
        at_end = F.lead("__pos").over(in_piece).isNull()
        nxt = F.when(at_end, F.col("__next_head")).otherwise(F.lead(following[0]).over(in_piece))
        outputs.append(nxt.alias(following[1]))
    return joined.select(*df.columns, *outputs)


def running_sum_by_key(df: DataFrame, key: str, order: list[Column], value: str, out: str) -> DataFrame:
    """``df`` with ``out``: the sum of ``value`` over the key's rows up to and including this one."""
    return running_by_key(df, key, order, value, out, "sum")
