"""Shared working folders for tables and files that a job writes and reads again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimsmith.session import new_folder, written

__all__ = ["file_system", "free_name", "new_folder", "written"]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def file_system(uri: str) -> tuple:
    """Arrow file system and path for a file below a shared folder, for use inside tasks."""
    from pyarrow import fs

    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)
