"""Exact deduplication that treats heavy digests apart from all others.

Texts are equal when they agree after every run of white space is replaced by one
space.  A digest that a large share of the rows carries would send all of them to one
shuffle task.  ``freqItems`` runs the Misra-Gries frequent-element count, which misses
no digest above its support, so such digests are known before anything is shuffled.
Their groups are counted exactly and, being few by construction, broadcast: rows of
heavy groups find their group where they are.  Only the other rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm.scratch import written

#: A digest on more than this share of the rows is heavy; at most 1/SUPPORT digests are.
SUPPORT = 0.002
WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: What :func:`exact_duplicates` returns, over a view named ``documents``.
EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM digests WINDOW same AS (PARTITION BY text_sha256)
"""


def text_digest(text: str):
    """SHA-256 of a text column after white-space folding; null counts as empty."""
    folded = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, " ")
    return F.sha2(folded.cast("binary"), 256)


def find_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", support: float = SUPPORT) -> DataFrame:
    """One row per input row: ``key``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``keep_id`` is the smallest non-null key of the rows with an equal text.  Rows that
    repeat the kept key are all kept, since the key cannot tell them apart.  A row with a
    null key is kept only when its whole group has none.  An empty table gives no rows.
    """
    rows = written(docs.select(F.col(key).alias("doc_id"), text_digest(text).alias("text_sha256")), "digests")
    frequent = rows.freqItems(["text_sha256"], support).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    group = (F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))

    heavy = F.broadcast(
        rows.join(F.broadcast(frequent), "text_sha256", "left_semi").groupBy("text_sha256").agg(*group)
    )
    of_heavy = rows.join(heavy, "text_sha256")
    light = rows.join(F.broadcast(frequent), "text_sha256", "left_anti")
    of_light = light.join(light.groupBy("text_sha256").agg(*group), "text_sha256")

    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull())
    return of_heavy.unionByName(of_light).select(
        F.col("doc_id").alias(key), "keep_id", "group_size", kept.alias("kept"), "text_sha256"
    )


def drop_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text repeats that of a row with a smaller key.

    ``key`` must identify rows; a row with a null key stays, as nothing can name it.
    """
    dropped = find_duplicates(docs, key, text).filter(~F.col("kept")).select(key)
    return docs.join(dropped, key, "left_anti")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts in ``documents`` and the row that stays of each."""
    return find_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
