"""Checkpoint and stage intermediate data in a shared directory so that it survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from sitelabels.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
STAGED_ROW_GROUP_BYTES = 16 << 20
# A task can sort or group this many results in a few hundred megabytes, which avoids spilling to disk.
ROWS_PER_TASK = 250_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="sitelabels-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory, for output with no caller-specified location."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, for plans that read it several times or in a loop."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Like `materialize`, but write compressed Parquet. Use for large data or reads that benefit from column pruning."""
    return _materialize_to_dir(new_temp_path(rows.sparkSession, purpose), rows)


@contextmanager
def staged_meanwhile(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `stage`, but delete the directory on exit. Data that is needed later must be staged inside the block."""
    staging_dir = new_temp_path(rows.sparkSession, purpose)
    try:
        yield _materialize_to_dir(staging_dir, rows)
    finally:
        files.remove_owned_dir(rows.sparkSession, staging_dir)


def _materialize_to_dir(path: str, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    with eager_shuffle_cleanup(spark):
        rows.write.option("parquet.block.size", STAGED_ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(rows.schema).parquet(path)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as each write in the block finishes, instead of waiting for garbage collection."""
    return _with_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"})


def with_shuffle_partitions(
    spark: SparkSession, tasks: int
) -> AbstractContextManager[None]:
    """Use `tasks` shuffle partitions in the block. Unlike with `repartition`, AQE can still split a skewed join."""
    settings = {
        "spark.sql.shuffle.partitions": str(tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return _with_settings(spark, settings)


def with_shuffle_partitions_for(rows: DataFrame) -> AbstractContextManager[None]:
    """Apply `with_shuffle_partitions` with enough partitions to process `rows` in memory, and at least one per core."""
    spark = rows.sparkSession
    return with_shuffle_partitions(
        spark,
        max(spark.sparkContext.defaultParallelism, rows.count() // ROWS_PER_TASK + 1),
    )


def with_bounded_file_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, write at most `ROWS_PER_TASK` rows per file and read each file in its own task.

    Spark sizes input partitions by compressed bytes, so one can hold millions of rows. A task buffers them all
    if it sorts them, or if it feeds a shuffle with more partitions than `spark.shuffle.sort.bypassMergeThreshold`.
    """
    settings = {
        "spark.sql.files.maxRecordsPerFile": str(ROWS_PER_TASK),
        "spark.sql.files.openCostInBytes": spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        ),
    }
    return _with_settings(spark, settings)


@contextmanager
def _with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)
