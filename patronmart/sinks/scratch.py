"""Shared scratch storage for checkpoints and intermediate data that must survive executor loss."""

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@functools.cache
def _process_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary folder that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="patronmart-", ignore_cleanup_errors=True)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _process_temp_folder().name


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique folder path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/run-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to shared storage, truncating its lineage."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_root(spark))
    return frame.checkpoint()


def written(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize `frame` as Parquet under the checkpoint root to truncate its lineage.

    Iterative algorithms use this instead of a checkpoint, which preserves Spark's size estimate.
    Every join multiplies that estimate, and after a dozen iterations just computing it takes
    minutes.
    """
    spark = frame.sparkSession
    path = new_scratch_folder(spark)
    frame.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(frame.schema).parquet(path)
