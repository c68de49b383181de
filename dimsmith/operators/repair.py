"""Repairs of a stored Type 2 history: no overlaps, no needless versions.

A version takes part in these repairs if it has a key and a start, and ends, if at all,
after it starts.  The steps along a key's versions are running aggregates over range
pieces, so a customer with a large part of the history is shared by several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimsmith.functions.columns import ts_literal
from dimsmith.operators.prefix import running_by_key, running_sum_by_key
from dimsmith.spec import CUSTOMER, DimensionSpec

NO_END = "9999-12-31 23:59:59.999999"


def has_period(spec: DimensionSpec = CUSTOMER) -> Column:
    """True for versions with a key and a period of some length; never NULL."""
    start, end = F.col(spec.effective_from), F.col(spec.effective_to)
    return F.col(spec.key).isNotNull() & start.isNotNull() & (end.isNull() | F.coalesce(end > start, F.lit(False)))


def with_previous_attributes(versions: DataFrame, out: str, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """``versions`` with the attributes of the key's version before as a struct, NULL on its first."""
    latest_first = [F.col(spec.effective_from).desc(), F.col(spec.surrogate_id).desc()]
    return running_by_key(
        versions.withColumn("__now", F.struct(*spec.attributes)),
        spec.key, latest_first, spec.surrogate_id, "__unused", "max", following=("__now", out),
    ).drop("__now", "__unused")


def without_overlaps(history: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """At most one valid and one open version per key at any time.

    Of versions that start together the one with the largest id stays, and each ends where
    the next one starts at the latest.  A new end also becomes ``updated_at``.
    """
    others = [c for c in spec.type2_columns if c not in (spec.key, spec.effective_from, spec.surrogate_id)]
    newest = F.max(F.struct(spec.surrogate_id, *others)).alias("v")
    single = history.filter(has_period(spec)).groupBy(spec.key, spec.effective_from).agg(newest)
    single = single.select(spec.key, spec.effective_from, "v.*")
    followed = running_by_key(
        single, spec.key, [F.col(spec.effective_from).asc()], spec.surrogate_id, "__unused", "max",
        following=(spec.effective_from, "__next"),
    )
    end = F.least(spec.effective_to, "__next")  # skips NULLs
    kept_end = end.eqNullSafe(F.col(spec.effective_to))
    return followed.withColumns(
        {
            spec.updated_at: F.when(kept_end, F.col(spec.updated_at)).otherwise(end),
            spec.effective_to: end,
            spec.is_current: end.isNull(),
        }
    ).select(*spec.type2_columns)


def compact(history: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """``history`` with adjacent versions of equal attributes merged into the first of them.

    A version joins the one before if the attributes are equal and it starts no later than
    everything merged so far ends.  Versions without a period stay as they are.
    """
    order = [F.col(spec.effective_from).asc(), F.col(spec.surrogate_id).asc()]
    versions = with_previous_attributes(history.filter(has_period(spec)), "__before", spec)
    differs = ~F.col("__before").eqNullSafe(F.struct(*spec.attributes))
    versions = running_sum_by_key(
        versions.withColumn("__new", differs.cast("int")), spec.key, order, "__new", "__alike"
    )
    # The stretches of equal attributes are numbered upwards, so the largest pair of number and
    # end among earlier versions is the latest end in the last stretch.  Runs that ended before
    # a gap cannot reach beyond it, so they need no stretch of their own.
    reach = F.struct("__alike", F.coalesce(F.col(spec.effective_to), ts_literal(NO_END)).alias("end"))
    versions = running_by_key(
        versions.withColumn("__reach", reach), spec.key, order, "__reach", "__so_far", "max", exclusive=True
    )
    joins = (F.col("__so_far.__alike") == F.col("__alike")) & (F.col(spec.effective_from) <= F.col("__so_far.end"))
    starts_run = (~F.coalesce(joins, F.lit(False))).cast("int")
    versions = running_sum_by_key(versions.withColumn("__starts", starts_run), spec.key, order, "__starts", "__run")

    first = F.min(F.struct(spec.effective_from, spec.surrogate_id, *spec.attributes, spec.created_at)).alias("first")
    endless = F.max(F.col(spec.effective_to).isNull())
    merged = versions.groupBy(spec.key, "__run").agg(
        first,
        F.when(~endless, F.max(spec.effective_to)).alias(spec.effective_to),
        F.max(spec.is_current).alias(spec.is_current),
        F.max(spec.updated_at).alias(spec.updated_at),
    )
    merged = merged.select(spec.key, "first.*", spec.effective_to, spec.is_current, spec.updated_at)
    return history.filter(~has_period(spec)).select(*spec.type2_columns).unionByName(merged)


def attribute_changes(history: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """One row per version and attribute that differs from the key's version before.

    Versions without a key or a start take no part; ends and gaps do not matter.
    """
    dated = history.filter(F.col(spec.key).isNotNull() & F.col(spec.effective_from).isNotNull())
    pairs = [
        F.struct(F.lit(a).alias("attribute"), F.col(f"__before.{a}").alias("old_value"), F.col(a).alias("new_value"))
        for a in spec.attributes
    ]
    return (
        with_previous_attributes(dated, "__before", spec)
        .filter(F.col("__before").isNotNull())
        .select(spec.surrogate_id, spec.key, F.explode(F.array(*pairs)).alias("c"), F.col(spec.effective_from).alias("changed_at"))
        .filter(~F.col("c.old_value").eqNullSafe(F.col("c.new_value")))
        .select(spec.surrogate_id, spec.key, "c.*", "changed_at")
    )
