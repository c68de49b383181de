"""Dimension tables kept between runs, as Parquet that Spark writes and no run rewrites.

A store is a folder::

    <root>/runs/                          small Parquet table, one row per finished run
    <root>/type1/<run>/                   the whole Type 1 table
    <root>/type2/<run>/is_current=true/   all versions open after the run
    <root>/type2/<run>/is_current=false/  the versions that the run closed

A run writes its tables to new folders and then adds its row to ``runs``, which also names
the change files that it applied.  A run that fails on the way adds no row, so the state
before it stays.  Finished Type 2 versions are never written again: the dimension is the
open versions of the last run and the closed ones of all runs.

Tables are bucketed by business key.  An apply joins them on that key, so Spark shuffles the
staged changes and leaves the dimension where it is.
"""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from dimsmith.sources.tables import is_missing
from dimsmith.spec import CUSTOMER, DimensionSpec

RUNS = (
    "seq bigint, job string, type1 string, type2 string, closed_rows bigint, "
    "next_id bigint, buckets int, files array<string>, restart boolean"
)
#: Customers per bucket, about, and buckets of a small table.
BUCKET_ROWS, FEWEST_BUCKETS = 1_000_000, 8


@dataclass
class Run:
    """A finished run: the folders it wrote, and what the next one needs to know."""

    seq: int
    job: str
    type1: str | None = None
    type2: str | None = None
    closed_rows: int = 0
    next_id: int = 1
    buckets: int = FEWEST_BUCKETS
    files: list[str] | None = None
    restart: bool = False


class DimensionStore:
    """Type 1 and Type 2 tables of one dimension below ``root``, written by one job at a time."""

    def __init__(self, spark: SparkSession, root: str, spec: DimensionSpec = CUSTOMER):
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec = spec
        self._runs: list[Run] | None = None

    # ---- runs ----------------------------------------------------------------
    def _read_runs(self) -> list[Run]:
        try:
            rows = self.spark.read.schema(RUNS).parquet(f"{self.root}/runs").orderBy("seq").collect()
        except AnalysisException as err:
            if is_missing(err):
                return []
            raise
        runs = [Run(**row.asDict()) for row in rows]
        start = max((i for i, run in enumerate(runs) if run.restart), default=0)
        return runs[start:]

    def runs(self) -> list[Run]:
        """Finished runs in order, from the last restart on."""
        if self._runs is None:
            self._runs = self._read_runs()
        return self._runs

    def latest(self) -> Run | None:
        return self.runs()[-1] if self.runs() else None

    def applied_files(self, kind: str) -> DataFrame:
        """Names of the change files applied to the ``type1`` or ``type2`` table since the last restart."""
        names = [(name,) for run in self.runs() if getattr(run, kind) for name in run.files or []]
        return self.spark.createDataFrame(names, f"{self.spec.source_file} string")

    @property
    def buckets(self) -> int:
        last = self.latest()
        return last.buckets if last else FEWEST_BUCKETS

    # ---- reading ---------------------------------------------------------------
    def _table(self, folder: str, kind: str) -> DataFrame:
        """The table in ``folder``, read through the catalog, which knows its buckets."""
        name = f"dimsmith_{folder.rpartition('/')[2]}"
        if not self.spark.catalog.tableExists(name):
            spec, schema = self.spec, self.spec.type1_schema if kind == "type1" else self.spec.type2_schema
            columns = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in schema)
            parts = f"PARTITIONED BY ({spec.is_current})" if kind == "type2" else ""
            self.spark.sql(
                f"CREATE TABLE {name} ({columns}) USING parquet {parts} "
                f"CLUSTERED BY ({spec.key}) SORTED BY ({spec.key}) INTO {self.buckets} BUCKETS LOCATION '{self.root}/{folder}'"
            )
            if parts:
                self.spark.catalog.recoverPartitions(name)
        return self.spark.table(name)

    def _last(self, kind: str) -> str | None:
        return next((folder for run in reversed(self.runs()) if (folder := getattr(run, kind))), None)

    def open_versions(self) -> DataFrame:
        """Type 2 versions that are open after the last run."""
        folder = self._last("type2")
        if folder is None:
            return self.spark.createDataFrame([], self.spec.type2_schema)
        return self._table(folder, "type2").filter(F.col(self.spec.is_current)).select(*self.spec.type2_columns)

    def closed_versions(self, after: int = 0) -> DataFrame:
        """Type 2 versions that runs later than number ``after`` closed, in one scan."""
        spec = self.spec
        closing = [run for run in self.runs() if run.seq > after and run.closed_rows]
        paths = [f"{self.root}/{run.type2}/{spec.is_current}=false" for run in closing]
        if not paths:
            return self.spark.createDataFrame([], spec.type2_schema)
        schema = spec.type2_schema
        stored = type(schema)([f for f in schema if f.name != spec.is_current])
        rows = self.spark.read.schema(stored).parquet(*paths)
        return rows.withColumn(spec.is_current, F.lit(False)).select(*spec.type2_columns)

    def touched_versions(self, before: Run) -> DataFrame:
        """Versions opened or closed since the run ``before``, as they are now, with their ``change``."""
        opened = self.open_versions().filter(F.col(self.spec.surrogate_id) >= before.next_id)
        closed = self.closed_versions(before.seq)
        return closed.withColumn("change", F.lit("closed")).unionByName(opened.withColumn("change", F.lit("opened")))

    def read_or_empty(self, kind: str) -> DataFrame:
        """The whole ``type1`` or ``type2`` table, empty where no run has written one."""
        if kind == "type2":
            return self.open_versions().unionByName(self.closed_versions())
        folder = self._last("type1")
        if folder is None:
            return self.spark.createDataFrame([], self.spec.type1_schema)
        return self._table(folder, "type1")

    def read(self, kind: str) -> DataFrame:
        """The whole ``type1`` or ``type2`` table; raises where no run has written one."""
        if self._last(kind) is None:
            raise LookupError(f"{self.root} holds no {kind} table")
        return self.read_or_empty(kind)

    # ---- writing ---------------------------------------------------------------
    def write_table(self, kind: str, rows: DataFrame, buckets: int | None = None) -> tuple[str, dict]:
        """Write ``rows`` to a new folder that no run names yet; returns it with counts of the rows.

        For Type 2 the rows are all open versions and those that the run closes.
        """
        spec, folder = self.spec, f"{kind}/{uuid.uuid4().hex}"
        counts = [F.count(F.lit(1)).alias("rows")]
        if kind == "type2":
            counts += [F.count_if(~F.col(spec.is_current)).alias("closed"), F.max(spec.surrogate_id).alias("top")]
        seen = Observation()
        writer = rows.observe(seen, *counts).write.format("parquet").options(path=f"{self.root}/{folder}", compression="zstd")
        if kind == "type2":
            writer = writer.partitionBy(spec.is_current)
        writer.bucketBy(buckets or self.buckets, spec.key).sortBy(spec.key).saveAsTable(f"dimsmith_{folder.rpartition('/')[2]}")
        return folder, seen.get

    def commit(
        self,
        job: str,
        type1: DataFrame | None = None,
        type2: DataFrame | None = None,
        files: list[str] | None = None,
        restart: bool = False,
        size: int | None = None,
    ) -> Run:
        """Write the given tables, then record them as one finished run.

        ``type2`` holds the open versions and those closed by this run.  With ``restart`` nothing
        written before counts any more; ``size`` is then about the number of keys to come, from
        which the number of buckets follows.  Raises if another run has finished meanwhile.
        """
        before = None if restart else self.latest()
        run = Run(seq=self.runs()[-1].seq + 1 if self.runs() else 1, job=job, files=files or [], restart=restart)
        if before:
            run.next_id, run.buckets = before.next_id, before.buckets
        elif size:
            run.buckets = max(FEWEST_BUCKETS, -(-size // BUCKET_ROWS))
        if type1 is not None:
            run.type1, _ = self.write_table("type1", type1, run.buckets)
        if type2 is not None:
            run.type2, counts = self.write_table("type2", type2, run.buckets)
            run.closed_rows = counts["closed"]
            run.next_id = max(run.next_id, (counts["top"] or 0) + 1)
        known = [r.seq for r in self.runs()]
        if [r.seq for r in self._read_runs()] != known:
            raise RuntimeError(f"another run has finished in {self.root} since this one started")
        self.spark.createDataFrame([asdict(run)], RUNS).coalesce(1).write.mode("append").parquet(f"{self.root}/runs")
        self._runs = [run] if restart else [*self.runs(), run]
        return run
