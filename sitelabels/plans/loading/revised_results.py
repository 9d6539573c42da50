"""Persistent results table that new results and revisions are upserted into."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sitelabels.operators.revisions import latest_versions, surviving_versions
from sitelabels.sources.ranged import RangePartitionedTable
from sitelabels.sources.workspace import (
    materialize,
    with_shuffle_partitions_for,
    staged_meanwhile,
    with_bounded_file_size,
)


class RevisedResultsStore:
    """Current results and their tombstones, stored in `output_dir` and range-partitioned by `result_id`.

    Attributes:
        current: One row per non-deleted result, with the `revision_id` and `changed_at` of its latest version.
        withdrawals: The latest tombstone for each result, so a late-arriving older version cannot restore it.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.current = RangePartitionedTable(
            spark, f"{output_dir}/results", "result_id"
        )
        self.withdrawals = RangePartitionedTable(
            spark, f"{output_dir}/withdrawals", "result_id"
        )

    def merge(self, batch: DataFrame, **metadata: Any) -> None:
        """Upsert a batch of result versions, tolerating out-of-order versions and duplicate revisions.

        The batch is first staged in files of bounded size, so that memory use per task does not depend on how the
        input was split into files.
        """
        # A streaming micro-batch has its own session, while the stored tables are read through `self.spark`.
        with (
            with_bounded_file_size(self.spark),
            with_bounded_file_size(batch.sparkSession),
            staged_meanwhile(batch, "versions") as versions,
        ):
            revisions = versions.filter("revision_id IS NOT NULL")
            with with_shuffle_partitions_for(revisions):
                latest_revisions = materialize(latest_versions(revisions))
            self.withdrawals.merge(
                latest_revisions.filter("is_deleted"), latest_versions
            )
            tombstones = materialize(self._withdrawals_near(versions))
            changes = (
                versions.filter("revision_id IS NULL")
                .unionByName(latest_revisions)
                .unionByName(tombstones)
            )
            self.current.upsert(changes, "result_id", surviving_versions, **metadata)

    def _withdrawals_near(self, versions: DataFrame) -> DataFrame:
        """Return the tombstones for `versions`, plus others in the range partitions being rewritten anyway.

        Reapplying the extra tombstones is idempotent, and filtering them out would require sorting every incoming ID.
        """
        tombstones = self.withdrawals.read(self.withdrawals.ranges_of(versions)).filter(
            "result_id IS NOT NULL"
        )
        return self.current.in_ranges(tombstones, self.current.ranges_of(versions))
