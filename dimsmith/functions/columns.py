"""Column expressions for comparing versions, filtering operation codes and ordering changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimsmith.spec import DimensionSpec


def attributes_differ(left: str, right: str, spec: DimensionSpec) -> Column:
    """True when any tracked attribute of two aliased sides differs; NULL equals NULL.

    Text is compared exactly: case, blanks and Unicode form all count.
    """
    cond = None
    for a in spec.attributes:
        c = ~F.col(f"{left}.{a}").eqNullSafe(F.col(f"{right}.{a}"))
        cond = c if cond is None else (cond | c)
    return cond


def attributes_equal(left: str, right: str, spec: DimensionSpec) -> Column:
    """True when every tracked attribute of two aliased sides matches; NULL matches NULL."""
    cond = None
    for a in spec.attributes:
        c = F.col(f"{left}.{a}").eqNullSafe(F.col(f"{right}.{a}"))
        cond = c if cond is None else (cond & c)
    return cond


def is_op(code: str, spec: DimensionSpec, side: str | None = None) -> Column:
    """Exact, case-sensitive match of the operation code; NULL never matches."""
    name = f"{side}.{spec.op}" if side else spec.op
    return F.coalesce(F.col(name) == F.lit(code), F.lit(False))


def newest_first(spec: DimensionSpec) -> list[Column]:
    """Sort order that puts a key's newest change first.

    Event time descending with NULL last, then each tie-breaker descending.
    """
    return [F.col(spec.event_time).desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in spec.tie_breakers
    ]


def change_order(spec: DimensionSpec) -> list[str]:
    """Column names whose struct maximum is the newest change of a key.

    Spark orders NULL below every value inside a struct, so the maximum picks the
    latest event time, a NULL time only when the key has no other, and then the
    largest tie-breakers: the same row that :func:`newest_first` ranks first.
    """
    return [spec.event_time, *spec.tie_breakers]


def null_safe_key(left: str, right: str, key: str) -> Column:
    """Join condition on a key where NULL matches NULL (for grouping NULL keys as one)."""
    return F.col(f"{left}.{key}").eqNullSafe(F.col(f"{right}.{key}"))


def ts_literal(value: str | dt.datetime) -> Column:
    """A zone-less timestamp literal; the session time zone plays no part."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")
