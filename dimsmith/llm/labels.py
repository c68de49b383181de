"""Labelled documents for learning: a held-out part by hash, and samples of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the ``part`` of ``parts`` whose labels are kept for tests."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))


def usable_labels(spark: SparkSession, folder: str, label: str, parts: int, part: int) -> DataFrame:
    """``doc_id`` and 0/1 ``label`` of all labelled documents that are not held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col(label).cast("int").alias("label"))
    return labels.filter(F.col("label").isNotNull() & ~held_out("doc_id", parts, part))


def training_rows(spark: SparkSession, folder: str, label: str, parts: int, part: int, most: int) -> DataFrame:
    """Documents with a 0/1 ``label`` that are not held out, about ``most`` of each label at the utmost.

    The sample is drawn from the labels, so it is small enough to be sent to the documents.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    usable = usable_labels(spark, folder, label, parts, part)
    return docs.join(F.broadcast(sample_per_label(usable, most)), "doc_id")


def sample_per_label(rows: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` rows of each label, or all where there are fewer, chosen by the key's hash.

    Adds ``label_rows``, the number of rows that have the label, sampled or not.
    """
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    part = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    chosen, size = F.lit(False), F.lit(None).cast("long")
    for label, count in counts.items():
        chosen |= (F.col("label") == label) & (part < most / count)
        size = F.when(F.col("label") == label, F.lit(count).cast("long")).otherwise(size)
    return rows.filter(chosen).withColumn("label_rows", size)
