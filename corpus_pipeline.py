"""From raw documents to training sequences: filter, deduplicate, mix and pack.

Each stage reads what the stage before it wrote.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimsmith.llm import exact_dedup, mixing, near_dedup, packing, quality
from dimsmith.llm.scratch import free_name, written


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier passes."""
    score = quality.score_quality(docs, quality.learn_from_folder(spark, folder))
    return docs.filter(score >= quality.CUT)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """As many tokens as came in, with the sources at their temperature weights, in mixed order."""
    size = free_name(docs, "n_tokens")
    mixed = mixing.mix(docs.withColumn(size, mixing.word_count("text")), size=size)
    return mixed.orderBy(free_name(docs, "mix_block"), free_name(docs, "mix_place")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids in sequences of fixed length."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", keep_distinct),
    ("near_dedup", keep_dissimilar),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``; returns the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
