"""Iteratively trim high outliers from each group until none remain."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelabels.operators.hot_groups import join_group_summary, add_running_totals
from sitelabels.sources.workspace import materialize

CUTOFF_STD_DEVS = 2

# A log value must exceed the cutoff by more than this to be dropped, so rounding error cannot affect the result.
CUTOFF_TOLERANCE = 1e-9

# Number of highest remaining values processed per group in one pass. Spark applies this limit before the shuffle.
VALUES_PER_PASS = 1000

# Scan values in descending order, skipping those above the current cutoff. The next is the highest remaining value.
# If it is within its own cutoff, trimming has converged; otherwise that cutoff starts the next trim.
_TRIM_AGGREGATE_EXPR = f"""aggregate(rungs, state, (state, rung) -> IF(
    state.settled OR rung.log_value > state.cutoff + {CUTOFF_TOLERANCE},
    state,
    named_struct(
        'settled', rung.log_value <= rung.cutoff + {CUTOFF_TOLERANCE},
        'trims', state.trims + int(rung.log_value > rung.cutoff + {CUTOFF_TOLERANCE}),
        'cutoff', rung.cutoff,
        'log_mean', rung.log_mean,
        'kept_count', rung.kept_count)))"""

_INITIAL_STATE_EXPR = "named_struct('settled', false, 'trims', 0, 'cutoff', double('inf'), 'log_mean', 0D, 'kept_count', 0L)"


def trim_high_outliers(
    df: DataFrame,
    keys: Sequence[str],
    min_values: int,
    values_per_pass: int = VALUES_PER_PASS,
) -> DataFrame:
    """Drop log values above the mean plus two standard deviations of the remaining values, until convergence.

    Returns `value_count`, `kept_count`, the number of `trims`, and the final `log_mean` and `cutoff` per group.

    The remaining values are always a prefix of the sorted group. Running sums give the cutoff for every prefix at
    once, so trimming needs only a descending scan rather than a full pass over the data per iteration.
    """
    cutoffs = _compute_cumulative_cutoffs(df, keys, min_values)
    pending = cutoffs.withColumn("state", F.expr(_INITIAL_STATE_EXPR))
    converged_dfs = []
    descending_window = Window.partitionBy(*keys).orderBy(F.desc("kept_count"))
    sorted_cutoffs = F.expr(
        "sort_array(collect_list(struct(kept_count, log_value, log_mean, cutoff)), false) AS rungs"
    )
    while True:
        top_values = pending.withColumn(
            "place", F.row_number().over(descending_window)
        ).filter(F.col("place") <= values_per_pass)
        grouped = top_values.groupBy(*keys, "value_count", "state").agg(sorted_cutoffs)
        trim_states = materialize(
            grouped.selectExpr(*keys, "value_count", f"{_TRIM_AGGREGATE_EXPR} AS state")
        )
        converged_dfs.append(trim_states.filter("state.settled"))
        unconverged = trim_states.filter("NOT state.settled").drop("value_count")
        if unconverged.isEmpty():
            return (
                reduce(DataFrame.unionByName, converged_dfs)
                .select(*keys, "value_count", "state.*")
                .drop("settled")
            )
        pending = join_group_summary(cutoffs, unconverged, keys).filter(
            f"log_value <= state.cutoff + {CUTOFF_TOLERANCE}"
        )


def _compute_cumulative_cutoffs(
    df: DataFrame, keys: Sequence[str], min_values: int
) -> DataFrame:
    """Return the cumulative count, mean and cutoff at each distinct log value in a group."""
    histogram = materialize(
        df.groupBy(*keys, F.expr("ln(result_value) AS log_value")).agg(
            F.count("*").alias("n")
        )
    )
    group_stats = histogram.groupBy(*keys).agg(
        F.sum("n").alias("value_count"), F.min("log_value").alias("lowest")
    )
    # Subtract the group minimum to avoid catastrophic cancellation in the variance of nearly equal values.
    shifted = join_group_summary(
        histogram, group_stats.filter(F.col("value_count") >= min_values), keys
    ).selectExpr(
        "*",
        "n * (log_value - lowest) AS rise",
        "n * pow(log_value - lowest, 2) AS square",
    )
    running_totals = add_running_totals(
        shifted, keys, ["log_value"], ["n", "rise", "square"]
    )
    variance = "greatest(running_square - running_rise * running_rise / running_n, 0) / greatest(running_n - 1, 1)"
    return running_totals.selectExpr(
        *keys,
        "value_count",
        "log_value",
        "running_n AS kept_count",
        "lowest + running_rise / running_n AS log_mean",
        f"lowest + running_rise / running_n + {CUTOFF_STD_DEVS} * sqrt({variance}) AS cutoff",
    )
