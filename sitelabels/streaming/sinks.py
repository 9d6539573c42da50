"""Exactly-once sinks for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from sitelabels.sources.ranged import RangePartitionedTable
from sitelabels.sources.stored import PartitionedTable
from sitelabels.streaming.ledger import DeduplicationLedger


def _run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()


def append_stream(stream: DataFrame, output_dir: str, table_name: str) -> DataFrame:
    """Append the available rows to the Parquet table `table_name` and return the full table."""
    path = f"{output_dir}/{table_name}"
    _run_available_now(
        stream.writeStream.format("parquet").option("path", path),
        f"{output_dir}/progress",
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def fold_stream(
    stream: DataFrame,
    output_dir: str,
    table: RangePartitionedTable | PartitionedTable,
    apply_batch: Callable[[DataFrame, int], None],
    progress: str = "progress",
) -> None:
    """Call `apply_batch` on each available micro-batch. It must record the `batch_id` in the table's metadata.

    Spark replays the last batch after a restart; the recorded ID shows whether it was already applied. An
    idempotent `apply_batch` need not record it. If no data has ever arrived, an empty batch creates the table.
    """

    def apply_once(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = table.notes().get("batch_id", -1)
        if last_batch_id > batch_id:
            raise RuntimeError(
                f"The table in {output_dir} is ahead of the stream, whose progress must have been lost"
            )
        if last_batch_id < batch_id:
            apply_batch(batch_df, batch_id)

    _run_available_now(
        stream.writeStream.foreachBatch(apply_once), f"{output_dir}/{progress}"
    )
    if not table.exists():
        apply_batch(stream.sparkSession.createDataFrame([], stream.schema), -1)


def merge_stream(
    stream: DataFrame,
    output_dir: str,
    table: RangePartitionedTable,
    reduce_fn: Callable[[DataFrame], DataFrame],
    ledger: DeduplicationLedger | None = None,
) -> DataFrame:
    """Merge each available micro-batch into the table and return the table. Pass a ledger to deduplicate rows."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = (
            batch_df if ledger is None else ledger.first_deliveries(batch_df, batch_id)
        )
        table.merge(updates_df, reduce_fn, batch_id=batch_id)

    fold_stream(stream, output_dir, table, merge_batch)
    return table.read()
