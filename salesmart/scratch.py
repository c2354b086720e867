"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from salesmart.session import is_local_mode

_scratch_dir_lock = threading.Lock()


def _resolve_scratch_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    context = spark.sparkContext
    with _scratch_dir_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-"))
        return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under ``<spark.checkpoint.dir>/salesmart-<application id>``.

    DataFrames may read it for the lifetime of the application, so it is not cleaned up.
    """
    app_id = spark.sparkContext.applicationId
    return f"{_resolve_scratch_dir(spark)}/salesmart-{app_id}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(
    df: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This truncates lineage in a way that survives executor loss, and exposes the actual data size
    for choosing between a broadcast and a shuffle. The ``partition_by`` column, if any, comes last.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)
