"""A dimension maintained by a stream of delivered change files.

A delivery may be written as several Parquet parts, so the stream does not follow the
parts themselves.  For each delivery a manifest lands: a JSON line with the name of the
change file and the paths of all its parts.  A change file is thus applied whole or not at
all, however many deliveries a micro-batch takes.  :class:`DimensionSink` applies them one
after another, ordered by the register of landed files (landing time, then name), with the
same one-pass sequence apply as the scheduled by-file job.

Exactly once.  The sink writes the new table version and then commits it in the
dimension store together with the names of the files it applied.  Files already
recorded are skipped, so a micro-batch that Spark replays after a crash (its
offsets were logged but its completion was not) changes nothing, and a restart
resumes after the last committed file.  An empty file changes nothing.

A Type 1 key error (an insert or update without a key in a file's stage) commits
the files before it and then stops the stream; the committed state stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimsmith.operators import batches
from dimsmith.operators.keys import KeyViolation
from dimsmith.plans import jobs
from dimsmith.sources.store import DimensionStore
from dimsmith.spec import CUSTOMER, DimensionSpec


def read_delivery_stream(spark: SparkSession, manifest_dir: str, max_deliveries: int = 1) -> DataFrame:
    """Stream of manifests: ``source_file`` and the paths of its ``parts``, oldest first.

    ``maxFileAge`` is lifted so that a delivery long after its window is still picked up.
    """
    return (
        spark.readStream.schema("source_file string, parts array<string>")
        .option("maxFilesPerTrigger", max_deliveries)
        .option("latestFirst", "false")
        .option("maxFileAge", "3650d")
        .json(manifest_dir)
    )


def read_change_stream(
    spark: SparkSession, landing_dir: str, max_files: int = 1, spec: DimensionSpec = CUSTOMER
) -> DataFrame:
    """Streaming frame over the Parquet change files landing in ``landing_dir``.

    Files are taken oldest first by modification time; ``maxFileAge`` is lifted so
    that a file landing long after its window is still picked up.
    """
    return (
        spark.readStream.schema(spec.feed_schema)
        .option("maxFilesPerTrigger", max_files)
        .option("latestFirst", "false")
        .option("maxFileAge", "3650d")
        .parquet(landing_dir)
    )


KEY_ERROR_STOP = "stream stopped by a staged insert or update without a key"


class DimensionSink:
    """``foreachBatch`` function applying each micro-batch to a dimension store."""

    def __init__(
        self,
        store: DimensionStore,
        kind: str,
        register: DataFrame,
        landed_col: str = "landed_at",
        spec: DimensionSpec = CUSTOMER,
    ):
        if kind not in ("type1", "type2"):
            raise ValueError("kind must be 'type1' or 'type2'")
        self.store = store
        self.kind = kind
        self.spec = spec
        # The register lists files, one row each: small next to the changes.
        self.order = batches.batches_by_landing(register, spec.source_file, landed_col)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spec = self.spec
        # One manifest for each delivery that the micro-batch takes.
        deliveries = batch.collect()
        parts = [part for delivery in deliveries for part in delivery["parts"]]
        reader = batch.sparkSession.read.schema(spec.feed_schema)
        rows = reader.parquet(*parts) if parts else batch.sparkSession.createDataFrame([], spec.feed_schema)
        order = self.order.filter(F.col(spec.source_file).isin([d["source_file"] for d in deliveries]))
        jobs.apply_by_file(self.store, rows, self.kind, order=order, spec=spec)
        if self.kind == "type1":
            if order.join(self.store.applied_files(self.kind), spec.source_file, "left_anti").head(1):
                raise KeyViolation(f"micro-batch {batch_id}: {KEY_ERROR_STOP} ({spec.key} is NULL)")


def start_dimension_stream(
    changes: DataFrame,
    sink: DimensionSink,
    checkpoint_location: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream; ``available_now`` processes what has landed and stops."""
    writer = changes.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_location)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_dimension_stream(
    spark: SparkSession,
    manifest_dir: str,
    store: DimensionStore,
    kind: str,
    register: DataFrame,
    checkpoint_location: str,
    max_deliveries: int = 1,
    spec: DimensionSpec = CUSTOMER,
) -> DataFrame:
    """Process every landed delivery, then return the committed dimension.

    A key error stops the stream and the last committed state is returned.
    """
    changes = read_delivery_stream(spark, manifest_dir, max_deliveries)
    sink = DimensionSink(store, kind, register, spec=spec)
    query = start_dimension_stream(changes, sink, checkpoint_location)
    try:
        query.awaitTermination()
    except Exception as err:  # the stream reports the sink's error wrapped
        if KEY_ERROR_STOP not in str(err):
            raise
    return DimensionStore(store.spark, store.root, spec).read(kind)
