"""Table-backed deduplication state, retained for the lifetime of a stream.

A duplicate or matching row can arrive arbitrarily late. Spark's state store would have to keep every row
on the executors indefinitely, and would send all rows of a hot key through one task. A persisted table
avoids both: duplicates are combined before the shuffle, and a batch reads only the partitions covering its IDs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.sources.ranged import RangePartitionedTable


class DeduplicationLedger:
    """Store each distinct row with the ID of the first batch it appeared in, range-partitioned by an ID column."""

    def __init__(self, spark: SparkSession, path: str, id_column: str) -> None:
        self.table = RangePartitionedTable(spark, path, id_column)

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge a batch into the ledger and return ledger rows, including at least all those that share its IDs.

        `is_new` flags the rows first seen in this batch. Idempotent: replaying the batch returns the same result.
        """

        def deduplicate(df: DataFrame) -> DataFrame:
            return df.groupBy(*batch_df.columns).agg(
                F.min("first_batch").alias("first_batch")
            )

        ledger_df = self.table.merge(
            batch_df.withColumn("first_batch", F.lit(batch_id).cast("long")),
            deduplicate,
        )
        return ledger_df.withColumn("is_new", F.col("first_batch") == batch_id).drop(
            "first_batch"
        )

    def first_deliveries(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge a batch into the ledger and return its distinct rows not seen in any earlier batch."""
        return self.admit(batch_df, batch_id).filter("is_new").drop("is_new")
