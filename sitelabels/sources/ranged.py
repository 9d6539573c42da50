"""Range-partitioned tables that are updated incrementally by rewriting only the affected key ranges."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from sitelabels.functions.search import count_less_than, long_array_literal
from sitelabels.sources.stored import PartitionedTable, repartition_for_write
from sitelabels.sources.workspace import ROWS_PER_TASK, materialize, stage

# Ranges above this row count are split, so the data rewritten by a small update does not grow with the table.
ROWS_PER_RANGE = 2_000_000

_LOWEST_KEY = -(2**63)
# Range sizes and split points are estimated from a key sample. This only affects how balanced ranges and tasks are.
_SAMPLED_KEYS_PER_RANGE = 2_000
# Rows with adjacent ids are similar and compress well together, so ids are assigned to tasks in blocks.
_IDS_PER_BLOCK = 256


class RangePartitionedTable:
    """A table partitioned by ranges of an integer `key`, with each range's inclusive lower bound in `range_start`.

    `made_with` describes the parameters used to build the rows. Opening a table built with different parameters
    raises `ValueError`, because a partial update would mix rows from both.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, made_with: str | None = None
    ) -> None:
        self.storage = PartitionedTable(spark, path, "range_start")
        self.key = F.expr(key).cast("long")
        self.made_with = self.notes().get("made_with", made_with)
        if made_with not in (None, self.made_with):
            raise ValueError(
                f"The table at {path} was made with {self.made_with}, not with {made_with}"
            )

    def exists(self) -> bool:
        return self.storage.exists()

    def notes(self) -> dict[str, Any]:
        return self.storage.notes()

    def read(self, ranges: Collection[int] | None = None) -> DataFrame:
        return self.storage.read(ranges).drop("range_start")

    def ranges_of(self, rows: DataFrame) -> list[int]:
        """Return the lower bounds of the ranges that contain the keys of `rows`."""
        starts_df = rows.select(self._range_start(self.storage.partitions(), self.key))
        return [start for (start,) in starts_df.distinct().collect()]

    def in_ranges(self, rows: DataFrame, ranges: Collection[int]) -> DataFrame:
        """Filter to the rows whose keys fall in the given ranges."""
        return rows.filter(
            self._range_start(self.storage.partitions(), self.key).isin(list(ranges))
        )

    def update(
        self,
        affected_df: DataFrame,
        template_df: DataFrame,
        transform_fn: Callable[[DataFrame], DataFrame],
        **notes: Any,
    ) -> DataFrame:
        """Rewrite the ranges that contain the keys of `affected_df` using `transform_fn`, and return their new rows.

        If the table does not exist yet, `transform_fn` receives an empty DataFrame with the schema of `template_df`.
        Its output is scanned twice, the first time only for the keys.
        """
        ranges = self.ranges_of(affected_df) if self.exists() else [_LOWEST_KEY]
        rows = transform_fn(
            self.read(ranges) if self.exists() else template_df.limit(0)
        )
        ranges = self._split_large(rows, ranges)
        return self._write(
            repartition_for_write(self._placed(rows, ranges), "range_start"),
            ranges,
            notes,
        )

    def upsert(
        self,
        changes_df: DataFrame,
        id_column: str,
        resolve_fn: Callable[[DataFrame, WindowSpec], DataFrame],
        **notes: Any,
    ) -> DataFrame:
        """Like `update`, but upsert in a single shuffle, for tables with only a few stored rows per id.

        `resolve_fn` receives the union of the changes and the stored rows of the affected ranges, plus a window
        partitioned by id. It must return the rows to keep, including their `range_start`. `changes_df` is scanned
        several times and may have extra columns.
        """
        rows, ranges = changes_df, [_LOWEST_KEY]
        if self.exists():
            ranges = self.ranges_of(changes_df)
            rows = self.read(ranges).unionByName(changes_df, allowMissingColumns=True)
        range_sizes = self._split_large(rows, ranges)
        id_window = Window.partitionBy("range_start", id_column, "task_no")
        resolved_df = resolve_fn(
            self._in_tasks(rows, range_sizes, id_column), id_window
        )
        return self._write(resolved_df.drop("task_no"), range_sizes, notes)

    def merge(
        self,
        changes_df: DataFrame,
        reduce_fn: Callable[[DataFrame], DataFrame],
        **notes: Any,
    ) -> DataFrame:
        """Merge the changes via `update`. `reduce_fn` must return one row per key and accept its own output."""
        if self.exists():
            changes_df = materialize(reduce_fn(changes_df))

        def apply_changes(existing_df: DataFrame) -> DataFrame:
            return stage(reduce_fn(existing_df.unionByName(changes_df)), "revised")

        return self.update(changes_df, changes_df, apply_changes, **notes)

    def _write(
        self, partitioned_df: DataFrame, ranges: Collection[int], notes: dict[str, Any]
    ) -> DataFrame:
        self.storage.replace(partitioned_df, ranges, made_with=self.made_with, **notes)
        return self.read(ranges)

    def _placed(self, rows: DataFrame, ranges: Collection[int]) -> DataFrame:
        return rows.withColumn("range_start", self._range_start(ranges, self.key))

    def _in_tasks(
        self, rows: DataFrame, range_sizes: Mapping[int, int], id_column: str
    ) -> DataFrame:
        """Add `range_start` and repartition by `task_no`, giving each range dedicated tasks in proportion to its size.

        `repartitionByRange` would need one or two extra scans to estimate what `range_sizes` already provides.
        """
        starts = _sort_range_starts(range_sizes)
        task_counts = [
            range_sizes[start] // ROWS_PER_TASK + 1 if start in range_sizes else 0
            for start in starts
        ]
        task_offsets = list(accumulate(task_counts, initial=0))
        start, task_count, task_offset = (
            F.get(long_array_literal(values), F.col("range_no"))
            for values in (starts, task_counts, task_offsets)
        )
        task_no = task_offset + F.pmod(
            F.hash(F.expr(f"{id_column} DIV {_IDS_PER_BLOCK}")), task_count
        )
        indexed_df = rows.withColumn("range_no", _get_range_index(starts, self.key))
        assigned_df = indexed_df.withColumns(
            {"range_start": start, "task_no": task_no.cast("int")}
        ).drop("range_no")
        return assigned_df.repartitionById(max(sum(task_counts), 1), "task_no")

    def _split_large(self, rows: DataFrame, ranges: Collection[int]) -> dict[int, int]:
        """Split oversized ranges into half-full ones and return the estimated row count for each range start.

        `rows` is scanned once to sample its keys.
        """
        sample_fraction = min(_SAMPLED_KEYS_PER_RANGE / ROWS_PER_RANGE, 1.0)
        sampled_df = materialize(
            rows.select(self.key.alias("key")).sample(sample_fraction, seed=0)
        )

        def assign_ranges(starts: Collection[int]) -> DataFrame:
            return sampled_df.withColumn(
                "range_start", self._range_start(starts, F.col("key"))
            )

        def estimate_sizes(starts: Collection[int]) -> dict[int, int]:
            counts = dict(
                assign_ranges(starts).groupBy("range_start").count().collect()
            )
            return {
                start: round(counts.get(start, 0) / sample_fraction) for start in starts
            }

        range_sizes = estimate_sizes(ranges)
        oversized_ranges = {
            start: size for start, size in range_sizes.items() if size > ROWS_PER_RANGE
        }
        if not oversized_ranges:
            return range_sizes
        keys_df = assign_ranges(ranges).filter(
            F.col("range_start").isin(*oversized_ranges)
        )
        repartitioned_df = keys_df.dropna().repartitionByRange(
            2 * sum(oversized_ranges.values()) // ROWS_PER_RANGE, "key"
        )
        min_key_rows = (
            repartitioned_df.groupBy("range_start", F.spark_partition_id())
            .agg(F.min("key"))
            .collect()
        )
        lower_bounds = sorted((start, key) for start, _, key in min_key_rows)
        split_points = {
            key
            for (prev_start, _), (start, key) in zip(lower_bounds, lower_bounds[1:])
            if prev_start == start
        }
        return estimate_sizes({*ranges, *split_points})

    def _range_start(self, starts: Collection[int], key: Column) -> Column:
        return F.get(
            long_array_literal(_sort_range_starts(starts)),
            _get_range_index(starts, key),
        )


def _sort_range_starts(starts: Collection[int]) -> list[int]:
    return sorted({_LOWEST_KEY, *starts})


def _get_range_index(starts: Collection[int], key: Column) -> Column:
    """Return the index of the key's range in `_sort_range_starts(starts)`. Null keys map to the first range."""
    boundaries = _sort_range_starts(starts)[1:]
    return (
        count_less_than(long_array_literal([start - 1 for start in boundaries]), key)
        if boundaries
        else F.lit(0)
    )
