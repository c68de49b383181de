"""Quality checks and profiles of a change feed, for monitoring deliveries.

All of them are aggregations or joins that Spark combines map-side or runs
against the small register of landed files; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimsmith.functions.columns import is_op
from dimsmith.spec import CUSTOMER, DimensionSpec


def rejects(feed: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Rows that cannot be applied as delivered, with the first reason that holds.

    ``null_key``, then ``bad_op`` (anything but exactly ``I``, ``U`` or ``D``;
    case and blanks count, NULL is bad), then ``null_change_ts``.
    """
    good_op = is_op(spec.insert_code, spec) | is_op(spec.update_code, spec) | is_op(spec.delete_code, spec)
    reason = (
        F.when(F.col(spec.key).isNull(), F.lit("null_key"))
        .when(~good_op, F.lit("bad_op"))
        .when(F.col(spec.event_time).isNull(), F.lit("null_change_ts"))
    )
    return feed.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def redeliveries(feed: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Log positions delivered on more than one row, with the files they came in."""
    g = feed.groupBy(spec.change_seq).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(spec.source_file).alias("n_files"),
        F.min(spec.source_file).alias("first_file"),
        F.max(spec.source_file).alias("last_file"),
    )
    return g.filter(F.col("n_rows") > 1)


def previous_landing(files: DataFrame) -> DataFrame:
    """Each file with ``prev_landed_at``: the latest landing strictly before its own.

    Computed over distinct landing times (one row per file in the register), so
    files landing at the same instant share the same previous landing.
    """
    times = files.select("landed_at").distinct()
    w = Window.orderBy("landed_at")
    prev = times.withColumn("prev_landed_at", F.lag("landed_at").over(w))
    return files.join(prev, "landed_at", "inner")


def _microseconds(interval: Column) -> Column:
    """Length of a day-time interval; unlike ``timestampdiff`` it knows no time zone."""
    hours = F.extract(F.lit("DAY"), interval) * 24 + F.extract(F.lit("HOUR"), interval)
    minutes = hours * 60 + F.extract(F.lit("MINUTE"), interval)
    return (minutes.cast("bigint") * 60_000_000 + F.extract(F.lit("SECOND"), interval) * 1_000_000).cast("bigint")


def late_changes(feed: DataFrame, files: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Rows whose event time precedes the landing of a file that landed before theirs.

    Rows of unlisted files and rows without an event time are left out; rows of
    the first file to land are never late.  ``lateness_us`` is the landing of the
    row's own file minus its event time, in microseconds.
    """
    landed = previous_landing(files).select("source_file", "landed_at", "prev_landed_at")
    j = feed.filter(F.col(spec.event_time).isNotNull()).join(
        landed.withColumnRenamed("source_file", spec.source_file), spec.source_file, "inner"
    )
    late = j.filter(F.col(spec.event_time) < F.col("prev_landed_at"))
    return late.select(
        spec.change_seq,
        spec.key,
        spec.event_time,
        spec.source_file,
        "landed_at",
        _microseconds(F.col("landed_at") - F.col(spec.event_time)).alias("lateness_us"),
    )


def profile(feed: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Rows and distinct keys per delivered file and operation code (code as delivered)."""
    return feed.groupBy(spec.source_file, spec.op).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct(spec.key).alias("n_keys")
    )


def heavy_hitters(feed: DataFrame, k: int = 10, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """The ``k`` keys with the most change rows (repeats included), ranked 1..k.

    Counting is combined map-side; the top ``k`` is taken per partition and merged,
    so only ``k`` rows per partition reach the final step.
    """
    counts = feed.filter(F.col(spec.key).isNotNull()).groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("n_changes")
    )
    top = counts.orderBy(F.col("n_changes").desc(), F.col(spec.key).asc()).limit(k)
    w = Window.orderBy(F.col("n_changes").desc(), F.col(spec.key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), spec.key, "n_changes")


def approx_keys_per_day(feed: DataFrame, rsd: float = 0.01, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Estimated distinct changed keys per calendar day of the event time (HyperLogLog++)."""
    dated = feed.filter(F.col(spec.event_time).isNotNull()).withColumn("day", F.to_date(spec.event_time))
    return dated.groupBy("day").agg(
        F.approx_count_distinct(spec.key, rsd).cast("double").alias("approx_keys")
    )
