"""Column roles and fixed schemas of a customer dimension maintained from a change feed.

A :class:`DimensionSpec` names every column the operators touch, so the same code
maintains any keyed dimension.  The defaults describe the customer tables:

* the source snapshot (one row per customer),
* the change feed (one row per delivered change, full after-image),
* the Type 1 table (one row per live customer) and
* the Type 2 table (one row per version, with validity period and surrogate id).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class DimensionSpec:
    """Names of the columns a dimension job reads and writes."""

    key: str = "customer_id"
    attributes: tuple[str, ...] = ("name", "email", "city")
    op: str = "op"
    insert_code: str = "I"
    update_code: str = "U"
    delete_code: str = "D"
    event_time: str = "change_ts"
    # Columns that order changes with the same event time, newest first.
    tie_breakers: tuple[str, ...] = ("change_seq", "source_file")
    source_file: str = "source_file"
    change_seq: str = "change_seq"
    created_at: str = "created_at"
    updated_at: str = "updated_at"
    surrogate_id: str = "surrogate_id"
    effective_from: str = "effective_from"
    effective_to: str = "effective_to"
    is_current: str = "is_current"
    key_type: T.DataType = T.LongType()

    @property
    def op_codes(self) -> tuple[str, str, str]:
        return (self.insert_code, self.update_code, self.delete_code)

    # ---- schemas -------------------------------------------------------
    def _text(self, names) -> list[T.StructField]:
        return [T.StructField(n, T.StringType(), True) for n in names]

    def _ts(self, *names) -> list[T.StructField]:
        return [T.StructField(n, T.TimestampNTZType(), True) for n in names]

    @property
    def snapshot_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(self.key, self.key_type, True)]
            + self._text(self.attributes)
            + self._ts(self.created_at, self.updated_at)
        )

    @property
    def type1_schema(self) -> T.StructType:
        return self.snapshot_schema

    @property
    def stage_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(self.key, self.key_type, True)]
            + self._text(self.attributes)
            + self._text([self.op])
            + self._ts(self.event_time, self.created_at, self.updated_at)
        )

    @property
    def feed_schema(self) -> T.StructType:
        return T.StructType(
            self.stage_schema.fields
            + [
                T.StructField(self.change_seq, T.LongType(), True),
                T.StructField(self.source_file, T.StringType(), True),
            ]
        )

    @property
    def type2_schema(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField(self.surrogate_id, T.LongType(), True),
                T.StructField(self.key, self.key_type, True),
            ]
            + self._text(self.attributes)
            + self._ts(self.effective_from, self.effective_to)
            + [T.StructField(self.is_current, T.BooleanType(), True)]
            + self._ts(self.created_at, self.updated_at)
        )

    @property
    def stage_columns(self) -> list[str]:
        return self.stage_schema.fieldNames()

    @property
    def feed_columns(self) -> list[str]:
        return self.feed_schema.fieldNames()

    @property
    def type1_columns(self) -> list[str]:
        return self.type1_schema.fieldNames()

    @property
    def type2_columns(self) -> list[str]:
        return self.type2_schema.fieldNames()


CUSTOMER = DimensionSpec()

# Schema of the register of landed change files.
FILES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
        T.StructField("producer", T.StringType(), True),
    ]
)
