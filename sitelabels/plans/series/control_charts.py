"""Control charts that detect deviations from each series' baseline period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelabels.functions.numbers import cast_for_addition
from sitelabels.keys import SERIES_KEYS
from sitelabels.plans.core import stages
from sitelabels.sources.tables import Source, open_tables
from sitelabels.spec import WATER, ReportSpec

# Relative tolerance on the control limit, so that rounding error never triggers a signal.
LIMIT_TOLERANCE = 1e-9


def release_control_charts(
    spark: SparkSession,
    source: Source,
    spec: ReportSpec = WATER,
    baseline_days: int = 8,
    limit_sds: float = 5.0,
) -> DataFrame:
    """Detect new releases, even below the screening level, with a Shewhart-CUSUM chart of each series.

    Only positive values are charted, with non-detects at half their limit. The control limit is `limit_sds` standard
    deviations above the mean of a series' first `baseline_days` sampled days. Returns one row per subsequent day: a
    detect signals `jump` if its value exceeds the limit, or `drift` if the cumulative sum does. Series whose baseline
    has no detects or zero variance are excluded.
    """
    if baseline_days < 2:
        raise ValueError(
            f"A baseline needs at least 2 days to vary, not {baseline_days}"
        )
    tables = open_tables(spark, source)
    daily_df = stages.get_daily_series(tables, spec).filter("result_value > 0")
    post_baseline_df = _get_post_baseline_days(
        stages.repartition_by_series(daily_df, tables, spec), baseline_days
    )

    # A CUSUM floored at zero equals the unbounded running sum minus its running minimum, so no recursion is needed.
    cumulative_window = (
        stages.series_window()
        .orderBy("sample_day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = post_baseline_df.withColumn(
        "free_sum",
        F.sum(F.expr("chart_value - baseline_mean - baseline_sd")).over(
            cumulative_window
        ),
    )
    excess = F.col("free_sum") - F.least(
        F.min("free_sum").over(cumulative_window), F.lit(0.0)
    )
    mean = F.col("baseline_mean")
    chart = running_sums.withColumns(
        {
            "cusum": mean + excess,
            "control_limit": mean + limit_sds * F.col("baseline_sd"),
        }
    )

    def exceeds_control_limit(column: str) -> Column:
        return F.expr(
            f"detected AND {column} - control_limit > {LIMIT_TOLERANCE}D * control_limit"
        )

    signal = (
        F.when(exceeds_control_limit("chart_value"), "jump")
        .when(exceeds_control_limit("cusum"), "drift")
        .otherwise("none")
    )
    metric_columns = [
        "chart_value",
        "baseline_mean",
        "baseline_sd",
        "cusum",
        "control_limit",
    ]
    return chart.select(
        *SERIES_KEYS, "sample_day", *metric_columns, signal.alias("signal")
    )


def _get_post_baseline_days(daily_df: DataFrame, baseline_days: int) -> DataFrame:
    """Return the days after a valid baseline period, with `chart_value`, `baseline_mean` and `baseline_sd`."""
    day_window = stages.series_window().orderBy("sample_day")
    full_series_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    value = cast_for_addition("result_value")
    doubled_value = cast_for_addition(
        value + F.when(F.col("detected"), value).otherwise(0)
    )
    numbered_df = daily_df.withColumns(
        {
            "day_no": F.row_number().over(day_window),
            "chart_value": doubled_value.cast("double") / 2,
            # Subtract before casting to double to preserve the variance of values that differ only in their last digits.
            "from_first": (
                doubled_value - F.first(doubled_value).over(full_series_window)
            ).cast("double")
            / 2,
        }
    )

    def baseline_only(column: str) -> Column:
        return F.when(F.col("day_no") <= baseline_days, F.col(column))

    with_baseline_stats = numbered_df.withColumns(
        {
            "baseline_mean": F.avg(baseline_only("chart_value")).over(
                full_series_window
            ),
            "baseline_sd": F.stddev_samp(baseline_only("from_first")).over(
                full_series_window
            ),
            "baseline_detected": F.bool_or(baseline_only("detected")).over(
                full_series_window
            ),
        }
    )
    return with_baseline_stats.filter(F.col("day_no") > baseline_days).filter(
        "baseline_detected AND baseline_sd > 0"
    )
