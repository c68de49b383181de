"""Shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone; there is no ring
table to keep or to ship.  Walking through growing shard counts, a key jumps to the
newest shard with probability 1/count, so a corpus that gets one more shard moves that
share of its rows into it and none between the old ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Parts in which the rows of each shard are numbered.
SLICES = 1024
#: A key needs about ln(shards) jumps; the few that need more than this take the long walk.
USUAL_JUMPS = 24


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of ``key``, from 0 to ``shards`` - 1.  A null key has a fixed shard too.

    From shard ``b`` the next jump goes to ``floor((b + 1) / r)`` with ``r`` uniform in
    (0, 1], drawn by hashing the key with the jump's number.  The last target below
    ``shards`` is the key's shard.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def walk(jumps: int) -> Column:
        def jump(state: Column, n: Column) -> Column:
            draw = (F.shiftrightunsigned(F.xxhash64(key, n), 11) + F.lit(1)) / F.lit(float(1 << 53))
            target = F.floor(F.least((state["next"] + 1) / draw, F.lit(float(1 << 62))))
            return (
                F.when(state["next"] >= shards, state)
                .otherwise(F.struct(state["next"].alias("shard"), target.alias("next")))
            )

        start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(jumps)), start, jump)

    usual = walk(min(shards, USUAL_JUMPS))
    if shards <= USUAL_JUMPS:
        return usual["shard"].cast("int")
    return F.when(usual["next"] >= shards, usual["shard"]).otherwise(walk(shards)["shard"]).cast("int")


def assign_shards(docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its ``key``, ``size``, ``text_crc32``, ``shard``, ``slot``, ``grown_shard``.

    ``size`` is the text's UTF-8 length plus 1, a null text counting as empty; ``slot``
    numbers each shard's rows from 0 without gaps; ``grown_shard`` is the shard under one
    more shard.  Shards are numbered in slices, so that no task holds a whole shard; text
    and key choose the slice, which also spreads a key that many rows share.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(key).alias("doc_id"),
        (F.length(body).cast("long") + 1).alias("size"),
        F.crc32(body).alias("text_crc32"),
    ).select(
        "*",
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        F.pmod(F.xxhash64("doc_id", "text_crc32", F.lit("slice")), F.lit(SLICES)).alias("slice"),
    )
    cell = ["shard", "slice"]
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*cell).count().select(
        *cell, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    order = Window.partitionBy(*cell).orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("place", F.row_number().over(order))
        .join(starts, cell)
        .select(
            F.col("doc_id").alias(key),
            "size",
            "text_crc32",
            "shard",
            (F.col("start") + F.col("place") - 1).alias("slot"),
            jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
        )
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` in one of eight shards, each row placed by its key."""
    placed = assign_shards(spark.read.parquet(f"{folder}/documents.parquet"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
