"""The latest change per key, kept as streaming state while change files arrive.

A streaming aggregation keeps, per key (all NULL keys as one group), the maximum
of a struct led by the stage ordering: event time (NULL below any time), then the
tie-breakers.  That maximum is the key's newest change whatever order the files
arrive in, and a row delivered again cannot displace it, so replays are harmless.
Spark keeps the state in its state store under the query's checkpoint, so it
survives restarts; the aggregation combines rows map-side before the shuffle.

Each micro-batch emits the keys whose state changed (update mode).  The sink
appends them to a log folder, one sub-folder per micro-batch id, overwriting that
sub-folder if Spark runs the micro-batch again.  :func:`read_stage_log` reads the
current stage back: the maximum per key over the log, which is the latest state
because the state only grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimsmith.functions.columns import change_order
from dimsmith.spec import CUSTOMER, DimensionSpec

_NEWEST = "__newest"


def _newest(spec: DimensionSpec) -> F.Column:
    ranked = change_order(spec)
    rest = [c for c in spec.stage_columns if c != spec.key]
    return F.max(F.struct(*[F.col(c) for c in ranked], *[F.col(c).alias(f"__v_{c}") for c in rest])).alias(_NEWEST)


def _unpack(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    return df.select(
        spec.key, *[F.col(f"{_NEWEST}.__v_{c}").alias(c) for c in spec.stage_columns if c != spec.key]
    )


def stage_state(changes: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Streaming aggregation: newest change struct per key."""
    return changes.groupBy(spec.key).agg(_newest(spec))


class StageLogSink:
    """``foreachBatch`` function appending each micro-batch's updated keys to a log."""

    def __init__(self, log_dir: str):
        self.log_dir = log_dir.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.log_dir}/batch={batch_id}")


def start_stage_stream(
    changes: DataFrame,
    log_dir: str,
    checkpoint_location: str,
    available_now: bool = True,
    spec: DimensionSpec = CUSTOMER,
) -> StreamingQuery:
    """Start the stateful stage stream writing updated keys to ``log_dir``."""
    writer = (
        stage_state(changes, spec)
        .writeStream.outputMode("update")
        .foreachBatch(StageLogSink(log_dir))
        .option("checkpointLocation", checkpoint_location)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_stage_log(spark: SparkSession, log_dir: str, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """The current stage from the log of updated keys (newest per key over all batches)."""
    log = spark.read.parquet(log_dir)
    return _unpack(log.groupBy(spec.key).agg(F.max(_NEWEST).alias(_NEWEST)), spec)


def run_stage_stream(
    spark: SparkSession,
    changes: DataFrame,
    log_dir: str,
    checkpoint_location: str,
    spec: DimensionSpec = CUSTOMER,
) -> DataFrame:
    """Process everything that has arrived, then return the current stage."""
    start_stage_stream(changes, log_dir, checkpoint_location, True, spec).awaitTermination()
    return read_stage_log(spark, log_dir, spec)
