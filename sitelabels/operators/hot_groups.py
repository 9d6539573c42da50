"""Skew-tolerant ordered and per-group operations that stay parallel when one group holds a large share of the rows.

A window function processes each group in a single task. That is fine for naturally bounded groups, such as the days
of one series, but not for hot keys such as a facility, location or analyte. These operators replace such windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from sitelabels.sources.workspace import materialize


def join_group_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a summary with one row per group back to `df`, using null-safe equality on the join keys.

    Spark only splits a skewed join if both sides read directly from a shuffle, which an aggregate on the join keys
    does not. Null-safe keys force a separate shuffle of the summary, so a hot group can be split across tasks.
    """
    key_aliases = {key: f"summary_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(
        summary_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def repartition_and_group(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group rows with a fixed partition count, so that AQE does not coalesce small but compute-heavy partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed_df = df.withColumn("group_hash", F.xxhash64(*keys))
    return hashed_df.repartition(num_partitions, "group_hash").groupBy(
        "group_hash", *keys
    )


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add `running_<col>`, the inclusive cumulative sum, and `total_<col>`, the group total, for each of `sum_cols`.

    `order_by` must be unique within a group. Rows are range-partitioned into partitions of similar size, regardless
    of group size. Each partition is summed independently and then offset by the totals of the preceding ones. The
    partition id, which increases with the sort order, is kept as `slice` for reuse in similar operations.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    slice_keys = [*keys, "slice"]

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy(*slice_keys)
        .agg(*(F.sum(col).alias(col) for col in sum_cols))
        .select(
            *slice_keys,
            F.count("*").over(group_window).alias("piece_count"),
            *(
                F.sum(col).over(preceding_window).alias(f"earlier_{col}")
                for col in sum_cols
            ),
            *(F.sum(col).over(group_window).alias(f"total_{col}") for col in sum_cols),
        )
        .filter("piece_count > 1")
        .drop("piece_count")
    )

    slice_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_exprs = {}
    for col in sum_cols:
        total_exprs[f"running_{col}"] = F.sum(col).over(running_window) + F.coalesce(
            f"earlier_{col}", F.lit(0)
        )
        total_exprs[f"total_{col}"] = F.coalesce(
            f"total_{col}", F.sum(col).over(slice_window)
        )

    # Safe to broadcast: only a partition's first and last groups can span partitions, so each has at most two offsets.
    joined_df = join_group_summary(
        partitioned_df, F.broadcast(offsets_df), slice_keys, "left"
    )
    return joined_df.withColumns(total_exprs).drop(
        *(f"earlier_{col}" for col in sum_cols)
    )


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based `row_no` within its group and the group's `row_count`. `order_by` must have no ties."""
    counted_df = add_running_totals(
        df.withColumn("rows", F.lit(1)), keys, order_by, ["rows"]
    )
    return counted_df.withColumnsRenamed(
        {"running_rows": "row_no", "total_rows": "row_count"}
    ).drop("rows", "slice")


def compute_median_bounds(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Return each group's `lower_middle` and `upper_middle` values, whose mean is the exact median.

    `histogram_df` has one row per group and distinct value, with its frequency in `weight_col`. Any `extra_aggs`
    are computed over it in the same aggregation.
    """
    cumulative_df = add_running_totals(histogram_df, keys, [value_col], [weight_col])
    is_middle = F.expr(
        f"total_{weight_col} BETWEEN 2 * (running_{weight_col} - {weight_col}) AND 2 * running_{weight_col}"
    )
    middle_value = F.when(is_middle, F.col(value_col))
    bounds = [
        F.min(middle_value).alias("lower_middle"),
        F.max(middle_value).alias("upper_middle"),
    ]
    return cumulative_df.groupBy(*keys).agg(*bounds, *extra_aggs)
