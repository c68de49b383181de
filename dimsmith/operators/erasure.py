"""Erasing the personal data of deleted keys from a dimension's inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimsmith.operators.changes import latest_per_key
from dimsmith.operators.type2 import current
from dimsmith.spec import CUSTOMER, DimensionSpec


def deleted_keys(feed: DataFrame, snapshot: DataFrame, history: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Keys whose newest change is a delete, and keys that only closed versions still know.

    Any other operation code, also a missing one, is no proof of deletion.  Reads no attributes.
    """
    newest = latest_per_key(feed.select(spec.key, spec.event_time, *spec.tie_breakers, spec.op), spec)
    known = newest.select(spec.key).union(snapshot.select(spec.key)).union(current(history, spec).select(spec.key))
    forgotten = history.select(spec.key).distinct().join(known, spec.key, "left_anti")
    deleted = newest.filter(F.col(spec.op) == spec.delete_code).select(spec.key)
    return deleted.union(forgotten).filter(F.col(spec.key).isNotNull()).distinct()


def erase(rows: DataFrame, keys: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """``rows`` with all attributes NULL where their key is among ``keys``, which are distinct."""
    marked = rows.join(keys.select(spec.key, F.lit(True).alias("__erased")), spec.key, "left")
    kept = {a: F.when(F.col("__erased").isNull(), F.col(a)) for a in spec.attributes}
    return marked.withColumns(kept).select(*rows.columns)
