"""Temperature mixing: draw sources by weights between their natural shares and equal ones.

A source's weight is its token share to the power of an exponent.  At 1 the corpus is
drawn as it is; towards 0 all sources come to weigh the same.  The exponent is the
largest at which the weights' entropy meets a target, but never so small that a source
repeats more often than allowed.

The weights become a reading order under a token budget.  Each source is laid out on a
line, one pseudorandom permutation of its rows after the other, and cut where its part of
the budget ends.  The lines are then divided into equally many blocks, so that every
block holds each source in its weight.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dimsmith.llm.scratch import free_name, written

ENTROPY = 0.95
REPEATS = 4.0
BLOCK_TOKENS = 262_144
#: Points tried in one pass over the source table; each pass narrows the exponent 16-fold.
POINTS, PASSES = 15, 8


def word_count(text: str) -> Column:
    """Words of a text column and one end mark; 1 for an empty or null text."""
    return (F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"\S+")) + 1).cast("long")


def _measures(shares: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """For each exponent the weights' entropy and the largest ratio of a weight to its share."""
    columns = []
    for i, a in enumerate(exponents):
        power = F.exp(F.col("log_share") * a)
        columns += [
            F.sum(power).alias(f"z{i}"),
            F.sum(power * F.col("log_share") * a).alias(f"s{i}"),
            F.max(F.exp(F.col("log_share") * (a - 1))).alias(f"r{i}"),
        ]
    row = shares.agg(F.log(F.count("*")).alias("full"), *columns).first()
    return [
        ((math.log(row[f"z{i}"]) - row[f"s{i}"] / row[f"z{i}"]) / (row["full"] or 1.0), row[f"r{i}"] / row[f"z{i}"])
        for i in range(len(exponents))
    ]


def find_exponent(shares: DataFrame, entropy: float, raise_limit: float) -> float:
    """Largest exponent in [0, 1] that meets ``entropy``, or the smallest within ``raise_limit``.

    ``shares`` has one row per source with ``log_share``.  ``entropy`` is a part of the
    largest possible entropy; ``raise_limit`` bounds a weight over its natural share.  The
    limit wins where both can't hold; if even the natural shares break it, the result is 1.
    """

    def bisect(holds_below) -> float:
        low, high = 0.0, 1.0
        for _ in range(PASSES):
            step = (high - low) / (POINTS + 1)
            points = [low + step * (i + 1) for i in range(POINTS)]
            below = sum(holds_below(*m) for m in _measures(shares, points))
            low, high = low + step * below, low + step * (below + 1)
        return (low + high) / 2

    (at_one, raised_one), (_, raised_zero) = _measures(shares, [1.0, 0.0])
    by_entropy = 1.0 if at_one >= entropy else bisect(lambda h, r: h >= entropy)
    if raised_zero <= raise_limit:
        return by_entropy
    return max(by_entropy, 1.0 if raised_one >= raise_limit else bisect(lambda h, r: r > raise_limit))


def mix(
    docs: DataFrame,
    source: str = "source",
    size: str = "n_tokens",
    key: str = "doc_id",
    budget: int | None = None,
    entropy: float = ENTROPY,
    repeats: float = REPEATS,
    seed: int = 0,
) -> DataFrame:
    """The rows of ``docs`` that the mix reads, once for each time, with their place in it.

    Adds ``mix_repeat`` (earlier passes over the row's source), ``mix_block`` and
    ``mix_place``; reading by block and place gives the mixed stream.  Names that ``docs``
    already uses get an underscore.  ``budget`` is in units of ``size`` and defaults to the
    sum over all rows.  A row is read if its middle lies within its source's part of the
    budget, so each part is met to half a row.  Null is a source like any other; a null or
    negative size counts as 0, and sources with no size at all are not read.  Rows with the
    same key stand next to each other in a permutation.  An empty table gives no rows.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(source).alias("source"),
        F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(0)), F.lit(0)).alias("size"),
        F.col(key).alias("key"),
    )
    totals = written(
        rows.groupBy("source").agg(F.sum("size").alias("total")).filter("total > 0"), "source-totals"
    )
    corpus = totals.agg(F.sum("total")).first()[0] or 1
    budget = budget or corpus
    shares = totals.withColumn("log_share", F.log(F.col("total") / corpus))
    exponent = find_exponent(shares, entropy, repeats * corpus / budget) if totals.head(1) else 1.0
    power = F.exp(F.col("log_share") * exponent)
    scale = shares.agg(F.sum(power)).first()[0] or 1.0
    quotas = shares.select(
        F.col("source").alias("of"), "total", (power / scale * budget).alias("quota")
    )

    place = F.xxhash64(F.lit(seed), "repeat", "key")
    drawn = (
        rows.join(quotas, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("repeat", F.explode(F.sequence(F.lit(0), F.ceil(F.col("quota") / F.col("total")).cast("int") - 1)))
        .withColumn("place", place)
        # A struct with NULL fields equals another, so rows are dealt once for both the window and the join.
        .withColumn("cell", F.struct("source", "repeat", F.shiftrightunsigned("place", 54).alias("slice")))
    )
    earlier = Window.partitionBy("cell.source").orderBy("cell.repeat", "cell.slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = drawn.groupBy("cell").agg(F.sum("size").alias("filled")).select(
        "cell", F.coalesce(F.sum("filled").over(earlier), F.lit(0)).alias("start")
    )
    within = Window.partitionBy("cell").orderBy("place", "key", "size").rowsBetween(Window.unboundedPreceding, -1)
    lined_up = drawn.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    middle = F.col("start") + F.col("before") + F.col("size") / 2
    blocks = -(-budget // BLOCK_TOKENS)
    return (
        lined_up.join(starts, "cell")
        .withColumn("middle", middle)
        .filter(F.col("middle") < F.col("quota"))
        .select(
            "row.*",
            F.col("repeat").alias(free_name(docs, "mix_repeat")),
            F.floor(F.col("middle") / F.col("quota") * blocks).alias(free_name(docs, "mix_block")),
            F.xxhash64(F.lit(seed), "key", "repeat", F.lit("place")).alias(free_name(docs, "mix_place")),
        )
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Reading order of ``documents`` with its sources at temperature weights."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix(docs.select("doc_id", "source", word_count("text").alias("n_tokens")))
