"""Reading snapshots, change feeds and dimension tables with fixed schemas."""

from dimsmith.sources.tables import (
    SchemaMismatch,
    read_change_csv,
    read_changes,
    read_files_register,
    read_history,
    read_snapshot,
    read_snapshot_csv,
    read_typed_parquet,
    read_type1,
    table_path,
)

__all__ = [
    "SchemaMismatch",
    "read_change_csv",
    "read_changes",
    "read_files_register",
    "read_history",
    "read_snapshot",
    "read_snapshot_csv",
    "read_typed_parquet",
    "read_type1",
    "table_path",
]
