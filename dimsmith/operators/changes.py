"""Reducing a change feed to the batch a dimension apply consumes.

The stage holds one row per business key (all NULL keys as one group): the key's
newest change by event time (NULL last), then by the tie-breakers, all descending.
The operation code is neither cleaned nor filtered before ranking, so a newest row
with an unknown code hides older valid ones.

``latest_per_key`` is an aggregation (maximum of a struct led by the ordering
columns), not a window: Spark combines it map-side, so a customer holding a large
share of the feed is reduced to one row per input partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimsmith.functions.columns import change_order, newest_first
from dimsmith.spec import CUSTOMER, DimensionSpec


def latest_per_key(feed: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Each key's newest change row, with all feed columns as delivered."""
    order = change_order(spec)
    rest = [c for c in feed.columns if c != spec.key and c not in order]
    newest = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("__newest")
    reduced = feed.groupBy(spec.key).agg(newest)
    return reduced.select(spec.key, *[F.col(f"__newest.{c}").alias(c) for c in feed.columns if c != spec.key]).select(
        *feed.columns
    )


def stage_changes(feed: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """The stage: the newest change per key, in the eight stage columns."""
    return latest_per_key(feed, spec).select(*spec.stage_columns)


def rank_changes(feed: DataFrame, spec: DimensionSpec = CUSTOMER, rank_col: str = "rn") -> DataFrame:
    """Every feed row with its 1-based position among its key's rows, newest first.

    A window over a whole key would send all rows of a hot key to one task.  Rows are
    numbered within each hour of a key instead, and a count of the key's rows per hour
    says how many newer ones there are.  The feed is shuffled once, on key and hour; the
    counts have one row for each hour in which a key changed.
    """
    time = F.col(spec.event_time)
    sliced = feed.withColumn("__slice", F.struct(F.col(spec.key).alias("key"), F.to_date(time).alias("day"), F.hour(time).alias("hour")))
    newer_hours = Window.partitionBy("__slice.key").orderBy(F.col("__slice.day").desc_nulls_last(), F.col("__slice.hour").desc())
    newer = F.sum("__rows").over(newer_hours.rowsBetween(Window.unboundedPreceding, -1))
    counts = sliced.groupBy("__slice").agg(F.count(F.lit(1)).alias("__rows")).select("__slice", newer.alias("__newer"))
    place = F.row_number().over(Window.partitionBy("__slice").orderBy(*newest_first(spec)))
    # A struct equals another with NULL in the same fields, so changes without key or time find their counts.
    ranked = sliced.withColumn("__place", place).join(counts, "__slice")
    return ranked.select(*feed.columns, (F.col("__place") + F.coalesce("__newer", F.lit(0))).cast("int").alias(rank_col))


def changes_from_snapshot(
    target: DataFrame, snapshot: DataFrame, at: Column, spec: DimensionSpec = CUSTOMER
) -> DataFrame:
    """The stage that brings a Type 2 ``target`` in line with a full ``snapshot`` taken ``at`` a time.

    Each snapshot row is an update, and each open key that the snapshot lacks a delete.  Keys
    without any version so far count from their ``created_at``.
    """
    seen = target.filter(F.col(spec.key).isNotNull()).groupBy(spec.key).agg(
        F.max(F.col(spec.is_current).eqNullSafe(F.lit(True))).alias("__open")
    )
    rows = snapshot.withColumn("__given", F.lit(True)).join(seen, spec.key, "full_outer")
    given = F.col("__given").isNotNull()
    return rows.filter(given | F.col("__open")).select(
        spec.key,
        *spec.attributes,
        F.when(given, F.lit(spec.update_code)).otherwise(F.lit(spec.delete_code)).alias(spec.op),
        F.when(F.col("__open").isNull(), F.col(spec.created_at)).otherwise(at).alias(spec.event_time),
        spec.created_at,
        spec.updated_at,
    )
