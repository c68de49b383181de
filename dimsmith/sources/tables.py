"""Typed scans of the customer tables.

Every reader binds columns by name and checks the files' schema against the fixed
one, so a renamed, missing or re-typed column is an error rather than a column of
NULLs.  A folder with no files reads as an empty frame of the right type.  Filters
and projections applied to the result reach the Parquet scan, because the readers
are plain ``spark.read`` calls.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from dimsmith.spec import CUSTOMER, FILES_SCHEMA, DimensionSpec


#: Tasks that check the schemas of a table's files, at most.
FILE_TASKS = 64


class SchemaMismatch(ValueError):
    """The files' columns do not match the fixed schema of the table."""


def table_path(root: str, name: str) -> str:
    """Location of a named table in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def is_missing(err: AnalysisException) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


def _compatible(found: T.DataType, wanted: T.DataType) -> bool:
    if found == wanted:
        return True
    # Narrower integers widen losslessly to the fixed type.
    ints = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    order = {t: i for i, t in enumerate(ints)}
    if isinstance(found, ints) and isinstance(wanted, ints):
        return order[type(found)] <= order[type(wanted)]
    return False


def _arrow_columns(uri: str) -> set[str]:
    """Names of the columns of a Parquet file, from its footer."""
    from pyarrow import fs, parquet

    if uri.startswith("file:"):
        system, path = fs.LocalFileSystem(), "/" + unquote(uri.removeprefix("file:")).lstrip("/")
    else:
        system, path = fs.FileSystem.from_uri(uri)
    with system.open_input_file(path) as file:
        return set(parquet.read_schema(file).names)


def _missing_in_some_file(found: DataFrame, wanted: set[str]) -> set[str]:
    """Columns that a single file lacks; a merged schema would fill them with NULL.

    Tasks read the schemas of the files and return the missing names alone.  Where Arrow cannot
    open a file, Spark reads its schema.
    """
    spark, files = found.sparkSession, found.inputFiles()
    if len(files) < 2:
        return set()  # the merged schema is that of the only file

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lacking = set()
            for uri in batch.uri:
                try:
                    lacking |= {(column, None) for column in wanted - _arrow_columns(uri)}
                except (OSError, ValueError):
                    lacking.add((None, uri))
            yield pd.DataFrame(sorted(lacking, key=repr), columns=["missing", "unread"], dtype=object)

    listed = spark.createDataFrame([(uri,) for uri in files], "uri string").repartition(min(len(files), FILE_TASKS))
    rows = listed.mapInPandas(task, "missing string, unread string").distinct().collect()
    missing = {row.missing for row in rows if row.missing}
    for row in rows:
        if row.unread:
            missing |= wanted - set(spark.read.parquet(row.unread).columns)
    return missing


def read_typed_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet files by column name and return exactly ``schema``'s columns.

    Raises :class:`SchemaMismatch` when a column is missing, unexpected or of an
    incompatible type.  A missing or empty location gives zero rows.
    """
    try:
        found = spark.read.option("mergeSchema", "true").parquet(path)
    except AnalysisException as err:
        if is_missing(err):
            return spark.createDataFrame([], schema)
        raise
    have = {f.name: f.dataType for f in found.schema.fields}
    want = {f.name: f.dataType for f in schema.fields}
    missing = sorted(set(want) - set(have)) or sorted(_missing_in_some_file(found, set(want)))
    extra = sorted(set(have) - set(want))
    wrong = sorted(n for n in want if n in have and not _compatible(have[n], want[n]))
    if missing or extra or wrong:
        raise SchemaMismatch(
            f"{path}: missing columns {missing}, unexpected columns {extra}, "
            f"wrong types {[(n, have[n].simpleString(), want[n].simpleString()) for n in wrong]}"
        )
    return found.select(
        *[
            found[f.name] if have[f.name] == f.dataType else found[f.name].cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_snapshot(spark: SparkSession, path: str, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """The source export: one row per business key."""
    return read_typed_parquet(spark, path, spec.snapshot_schema)


def read_type1(spark: SparkSession, path: str, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """A stored Type 1 table."""
    return read_typed_parquet(spark, path, spec.type1_schema)


def read_changes(spark: SparkSession, path: str, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Every delivered change row, repeats kept, values as delivered."""
    return read_typed_parquet(spark, path, spec.feed_schema)


def read_history(spark: SparkSession, path: str, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """A stored Type 2 table."""
    return read_typed_parquet(spark, path, spec.type2_schema)


def read_files_register(spark: SparkSession, path: str) -> DataFrame:
    """The register of landed change files."""
    return read_typed_parquet(spark, path, FILES_SCHEMA)


_TS_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def _csv_records(lines: DataFrame, columns: list[str]) -> DataFrame:
    """``file`` and ``text`` of each CSV record in ``lines`` (``file, block, value``), without the headers.

    A record goes on over line breaks inside quotes.  Whether a block of a file begins inside
    quotes follows from the number of quotes before it; records that reach over the end of a
    block are put together afterwards.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"))
    inside = (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside")
    known = lines.join(F.broadcast(blocks.select("file", "block", inside)), ["file", "block"], "left")
    lost = F.raise_error(F.lit("the blocks of a CSV file changed while it was read"))
    known = known.select("file", "block", F.coalesce("inside", lost.cast("boolean")).alias("inside"), "value")

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, held, quoted, begun, header = (None, None), [], False, False, False
        for batch in batches:
            out = []
            for file, block, inside, line in zip(batch["file"], batch["block"], batch["inside"], batch["value"]):
                if (file, block) != at:
                    if held:
                        out.append((*at, 0 if begun else 1, "\n".join(held)))
                    at, held, quoted, begun, header = (file, block), [], inside, inside, block == 0
                held.append(line)
                quoted ^= line.count('"') % 2 == 1
                if quoted:
                    continue
                text = "\n".join(held).removesuffix("\r")
                if header:
                    found = next(csv.reader([text.removeprefix("\ufeff")]), [])
                    if [c.lower() for c in found] != [c.lower() for c in columns]:
                        raise SchemaMismatch(f"CSV header of {file} is {found}, not {columns}")
                elif text:
                    out.append((file, block, 0 if begun else None, text))
                held, begun, header = [], False, False
            yield pd.DataFrame(out, columns=["file", "block", "piece", "text"]).astype({"piece": "Int32"})
        if held:
            yield pd.DataFrame([(*at, 0 if begun else 1, "\n".join(held))], columns=["file", "block", "piece", "text"])

    rows = known.mapInPandas(task, "file string, block long, piece int, text string")
    # At most two pieces of a block: the end of an earlier record (0) and the beginning of one that goes on (1).
    order = Window.partitionBy("file").orderBy("block", "piece")
    pieces = rows.filter("piece IS NOT NULL").withColumn("record", F.sum("piece").over(order))
    whole = pieces.groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("block", "piece", "text")))["text"].alias("texts"))
    return rows.filter("piece IS NULL").select("file", "text").union(whole.select("file", F.array_join("texts", "\n")))


def _csv(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool, null: str, pattern: str | None = None) -> DataFrame:
    """Rows of ordinary CSV files with a header, and the ``__file`` each is from; a quote inside quoted text is doubled.

    ``null`` is the text that stands for NULL; if it is empty, empty text reads as NULL too.
    ``line_breaks`` allows line breaks in quoted text.  Several tasks share a large file either way.
    """
    options = {"mode": "FAILFAST", "quote": '"', "escape": '"', "nullValue": null, "timestampNTZFormat": _TS_FORMAT}
    chosen = {"pathGlobFilter": pattern} if pattern else {}
    if not line_breaks:
        reader = spark.read.schema(schema).options(header="true", enforceSchema="false", **options, **chosen)
        return reader.csv(path).withColumn("__file", F.input_file_name())
    lines = spark.read.options(lineSep="\n", **chosen).text(path)
    lines = lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    row = F.from_csv("text", names, {**options, "multiLine": "true", "lineSep": "\n"}).alias("row")
    return _csv_records(lines, schema.names).select("file", row).select("row.*", F.col("file").alias("__file"))


def read_snapshot_csv(
    spark: SparkSession, path: str, spec: DimensionSpec = CUSTOMER, line_breaks: bool = False, null: str = ""
) -> DataFrame:
    """A snapshot export as CSV with a header; a value that does not parse raises."""
    return _csv(spark, path, spec.snapshot_schema, line_breaks, null).drop("__file")


def read_change_csv(
    spark: SparkSession,
    folder: str,
    pattern: str = "customers_cdc*.csv",
    spec: DimensionSpec = CUSTOMER,
    with_log_columns: bool = False,
    line_breaks: bool = False,
    null: str = "",
) -> DataFrame:
    """All change files in ``folder`` whose name matches ``pattern``, as one typed frame.

    Each file has a header.  By default it holds the eight stage columns and the
    file name is taken from the path; with ``with_log_columns`` it also holds
    ``change_seq`` and ``source_file``.  Every header must name the columns in the
    fixed order (``enforceSchema`` off), so a file with swapped columns fails
    instead of being misread.  An empty or missing folder gives zero rows.
    """
    schema = spec.feed_schema if with_log_columns else spec.stage_schema
    try:
        df = _csv(spark, folder, schema, line_breaks, null, pattern)
    except AnalysisException as err:
        if is_missing(err):
            return spark.createDataFrame([], spec.feed_schema)
        raise
    if not with_log_columns:
        df = df.withColumn(spec.change_seq, F.lit(None).cast("bigint")).withColumn(
            spec.source_file, F.regexp_extract("__file", r"([^/]+)$", 1)
        )
    return df.select(*spec.feed_columns)
