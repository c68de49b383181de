"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from dimsmith.functions.columns import (
    attributes_differ,
    attributes_equal,
    change_order,
    is_op,
    newest_first,
    null_safe_key,
    ts_literal,
)

__all__ = [
    "attributes_differ",
    "attributes_equal",
    "change_order",
    "is_op",
    "newest_first",
    "null_safe_key",
    "ts_literal",
]
