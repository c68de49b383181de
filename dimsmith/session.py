"""Where jobs keep materialised intermediates and the tables they write.

Both live in the shared folder the cluster names in ``spark.checkpoint.dir``, so
they survive the loss of any executor.  A job never picks a machine-local folder
by itself; tests set the option on their own session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_OPTION = "dimsmith.store.dir"


class MissingCheckpointDir(RuntimeError):
    """The session names no shared folder for checkpoints."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the context if only configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise MissingCheckpointDir(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def store_dir(spark: SparkSession) -> str:
    """Root folder for dimension tables written by the named jobs.

    ``dimsmith.store.dir`` when set, else a folder beside the checkpoints.
    """
    explicit = spark.conf.get(STORE_OPTION, None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not base:
        base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/dimsmith-store"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never reused, so no run overwrites another."""
    return f"{store_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the shared checkpoint folder, deleted when the application ends."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return folder


def written(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``df`` written to a shared folder and read back, so later steps never recompute it."""
    spark = df.sparkSession
    path = f"{new_folder(spark, name)}/table"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
