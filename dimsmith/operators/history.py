"""Reads and checks over a stored Type 2 history.

Validity periods are half-open, ``[effective_from, effective_to)``, with a NULL
end meaning the version is still valid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimsmith.functions.columns import ts_literal
from dimsmith.operators.prefix import running_by_key
from dimsmith.operators.type2 import current
from dimsmith.spec import CUSTOMER, DimensionSpec


def valid_at(instant: Column, spec: DimensionSpec = CUSTOMER) -> Column:
    """True for versions whose period contains ``instant``; NULL starts never qualify."""
    start = F.col(spec.effective_from)
    end = F.col(spec.effective_to)
    return F.coalesce((start <= instant) & (end.isNull() | (end > instant)), F.lit(False))


def as_of(history: DataFrame, instant: str | dt.datetime, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Versions valid at ``instant`` (no zone); ``is_current`` plays no part."""
    return history.filter(valid_at(ts_literal(instant), spec))


def changes_between(
    history: DataFrame, start: str | dt.datetime, end: str | dt.datetime, spec: DimensionSpec = CUSTOMER
) -> DataFrame:
    """Versions opened or closed in ``[start, end)``, with the event that happened."""
    lo, hi = ts_literal(start), ts_literal(end)

    def inside(c: str) -> Column:
        return F.coalesce((F.col(c) >= lo) & (F.col(c) < hi), F.lit(False))

    opened, closed_ = inside(spec.effective_from), inside(spec.effective_to)
    event = (
        F.when(opened & closed_, F.lit("opened_and_closed"))
        .when(opened, F.lit("opened"))
        .when(closed_, F.lit("closed"))
    )
    return history.withColumn("event", event).filter(F.col("event").isNotNull())


def version_counts(history: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Versions, open versions and first/last start per key (NULL keys as one group)."""
    return history.groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_if(F.col(spec.is_current).eqNullSafe(F.lit(True))).alias("n_open"),
        F.min(spec.effective_from).alias("first_from"),
        F.max(spec.effective_from).alias("last_from"),
    )


def open_version_violations(target: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Keys with more than one open version, and the NULL-key group, with ``n_open``."""
    counts = current(target, spec).groupBy(spec.key).agg(F.count(F.lit(1)).alias("n_open"))
    return counts.filter(F.col(spec.key).isNull() | (F.col("n_open") > 1))


def live_count_by_day(
    history: DataFrame, first_day: str, last_day: str, spec: DimensionSpec = CUSTOMER
) -> DataFrame:
    """Distinct keys with a version valid at noon of each day in ``[first_day, last_day]``.

    A sweep line instead of a days-by-versions product: each version becomes the
    range of days whose noon it covers; per (key, day) the +1/-1 boundaries are
    summed map-side, so a key contributes at most two rows per distinct boundary
    day however many versions it has.  A running sum per key finds the days where
    the key becomes live or stops being live, and a running sum of those changes
    over the calendar gives the count.
    """
    d0 = F.to_date(F.lit(first_day))
    d1 = F.to_date(F.lit(last_day))
    noon = F.expr("INTERVAL 12 HOURS")
    start = F.col(spec.effective_from) - noon
    # First day whose noon is at or after effective_from.
    first = F.when(start == F.to_date(start).cast("timestamp_ntz"), F.to_date(start)).otherwise(
        F.date_add(F.to_date(start), 1)
    )
    end = F.col(spec.effective_to) - noon
    # Last day whose noon is before effective_to.
    last = F.when(end == F.to_date(end).cast("timestamp_ntz"), F.date_sub(F.to_date(end), 1)).otherwise(F.to_date(end))
    v = history.filter(F.col(spec.key).isNotNull() & F.col(spec.effective_from).isNotNull()).select(
        spec.key,
        F.greatest(first, d0).alias("a"),
        F.least(F.coalesce(last, d1), d1).alias("b"),
    ).filter(F.col("a") <= F.col("b"))
    bounds = v.select(spec.key, F.col("a").alias("day"), F.lit(1).alias("d")).unionByName(
        v.select(spec.key, F.date_add("b", 1).alias("day"), F.lit(-1).alias("d"))
    )
    per_key = bounds.groupBy(spec.key, "day").agg(F.sum("d").alias("d"))
    w = Window.partitionBy(spec.key).orderBy("day")
    cover = per_key.withColumn("cover", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    cover = cover.withColumn("was", F.coalesce(F.lag("cover").over(w), F.lit(0)))
    change = (
        F.when((F.col("cover") > 0) & (F.col("was") <= 0), 1)
        .when((F.col("cover") <= 0) & (F.col("was") > 0), -1)
        .otherwise(0)
    )
    per_day = cover.select("day", change.alias("c")).groupBy("day").agg(F.sum("c").alias("c"))
    spark = history.sparkSession
    n_days = (dt.date.fromisoformat(last_day) - dt.date.fromisoformat(first_day)).days + 1
    calendar = spark.range(n_days).select(F.date_add(d0, F.col("id").cast("int")).alias("day"))
    days = calendar.join(per_day, "day", "left").fillna(0, ["c"])
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("day", F.sum("c").over(running).cast("bigint").alias("live_customers"))


def integrity(history: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """One row per version and broken rule.

    Rules: ``null_key``; ``open_with_end``; ``closed_without_end``; ``inverted``
    (ends before it starts); ``several_open`` (another open version of the same
    key); ``overlap`` (another version of the same key whose period intersects,
    NULL end unbounded; versions with a NULL start or an inverted or empty period
    take no part).

    Overlaps are found without pairing versions: sorted by start per key, a
    period overlaps another exactly when an earlier one ends after it starts or
    the next one starts before it ends.
    """
    sid, key = spec.surrogate_id, spec.key
    is_open = F.col(spec.is_current).eqNullSafe(F.lit(True))
    start, end = F.col(spec.effective_from), F.col(spec.effective_to)
    simple = history.select(
        sid,
        key,
        F.array_compact(
            F.array(
                F.when(F.col(key).isNull(), F.lit("null_key")),
                F.when(is_open & end.isNotNull(), F.lit("open_with_end")),
                F.when(~is_open & end.isNull(), F.lit("closed_without_end")),
                F.when(end < start, F.lit("inverted")),
            )
        ).alias("rules"),
    ).select(sid, key, F.explode("rules").alias("rule"))

    several = open_version_violations(history, spec).filter(F.col(key).isNotNull()).select(key)
    several_rows = current(history, spec).join(several, key, "left_semi").select(
        sid, key, F.lit("several_open").alias("rule")
    )

    periods = history.filter(
        F.col(key).isNotNull() & start.isNotNull() & (end.isNull() | (end > start))
    ).select(sid, key, spec.effective_from, spec.effective_to)
    far = F.lit("9999-12-31 23:59:59.999999").cast("timestamp_ntz")
    end_or_far = F.coalesce(end, far)
    periods = periods.withColumn("__end", end_or_far)
    # Latest end among earlier periods and the next period's start, in one pass
    # that splits a hot key over tasks.
    forward = [start.asc(), end.asc_nulls_last(), F.col(sid).asc()]
    flagged = running_by_key(
        periods, key, forward, "__end", "prev_end", "max", exclusive=True,
        following=(spec.effective_from, "next_start"),
    )
    overlap = flagged.filter(
        F.coalesce(F.col("prev_end") > start, F.lit(False))
        | F.coalesce(F.col("next_start") < end_or_far, F.lit(False))
    ).select(sid, key, F.lit("overlap").alias("rule"))
    return simple.unionByName(several_rows).unionByName(overlap)
