"""Surrogate ids and key validation.

``assign_ids`` numbers rows densely in a given order.  They are not moved to one
partition: rows are range-partitioned on the order (so a hot key is split
over several tasks), written once so that partition contents are fixed, and each
row's id is the start plus the row count of earlier partitions plus its position
in its own partition.  The per-partition counts form a table with one row per
partition, which is what gets broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimsmith.session import checkpoint_dir, written
from dimsmith.spec import CUSTOMER, DimensionSpec

_PID = "__pid"
_POS = "__pos"
_OFF = "__off"


class KeyViolation(ValueError):
    """A business key is NULL or occurs more than once where it must be unique."""


def positioned(df: DataFrame, order: list[Column]) -> DataFrame:
    """Range-partition and sort ``df`` by ``order``, checkpoint it, and tag each row.

    Adds ``__pid`` (partition) and ``__pos`` (0-based position inside it).  The
    checkpoint fixes which rows land in which partition, so every later use of the
    result sees the same positions, also after an executor is lost.
    """
    checkpoint_dir(df.sparkSession)
    return _tagged(df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True))


def _tagged(ordered: DataFrame) -> DataFrame:
    pid = F.spark_partition_id()
    return ordered.withColumn(_PID, pid).withColumn(
        _POS, F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    )


def partition_offsets(tagged: DataFrame) -> DataFrame:
    """Rows in all earlier partitions, per partition of a frame with the tags of :func:`positioned`.

    One row per partition, so it is small by construction.
    """
    sizes = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(_PID, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFF))


def assign_ids(
    df: DataFrame,
    order: list[Column],
    start: int,
    id_col: str = "surrogate_id",
) -> DataFrame:
    """Give each row the id ``start``, ``start + 1``, ... in ``order``.

    ``order`` should be a total order on the rows (ties get distinct ids in an
    unspecified order).  The rows are range-partitioned and written with their positions, and each
    id is the start plus the rows of earlier partitions plus the position in its partition.
    """
    tagged = written(_tagged(df.repartitionByRange(*order).sortWithinPartitions(*order)), "numbered", "zstd")
    numbered = tagged.join(F.broadcast(partition_offsets(tagged)), _PID, "inner")
    return numbered.withColumn(
        id_col, (F.lit(start) + F.col(_OFF) + F.col(_POS)).cast("bigint")
    ).drop(_PID, _POS, _OFF)


def largest_id(existing: DataFrame, id_col: str = "surrogate_id") -> int:
    """The largest id of a table, 0 when it is empty (a single scalar aggregate)."""
    top = existing.agg(F.max(id_col)).first()[0]
    return int(top) if top is not None else 0


def key_violations(df: DataFrame, key: str, count_col: str = "n_rows") -> DataFrame:
    """Keys that are NULL or occur on more than one row, with their row count.

    All NULL keys form one group.  The count is a map-side combined aggregate, so a
    hot key does not gather its rows in one task.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    return counts.filter(F.col(key).isNull() | (F.col(count_col) > 1))


def require_unique_keys(df: DataFrame, spec: DimensionSpec = CUSTOMER) -> None:
    """Raise :class:`KeyViolation` if any key of ``df`` is NULL or repeated."""
    bad = key_violations(df, spec.key).limit(5).collect()
    if bad:
        raise KeyViolation(
            f"{spec.key} must be unique and not null; offending keys: "
            + ", ".join(f"{r[spec.key]} ({r['n_rows']} rows)" for r in bad)
        )
