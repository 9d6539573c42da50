"""Track changes across sampled days for each location and analyte.

Rows are reduced to one per calendar day before any window is applied, which bounds the window partition size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelabels.functions.numbers import cast_for_addition, as_double, is_scaled_greater
from sitelabels.keys import LOCATION_KEYS, SERIES_KEYS
from sitelabels.plans.core import stages
from sitelabels.sources.tables import Source, open_tables
from sitelabels.sources.workspace import materialize
from sitelabels.spec import WATER, ReportSpec

DAYS_IN_WINDOW = 365


def monitoring_gaps(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER, max_days: int = 365
) -> DataFrame:
    """Find sampling gaps longer than `max_days` at each location, including gaps still open at the end of the data."""
    results = stages.filter_located_and_dated(
        stages.get_screened_results(open_tables(spark, source), spec)
    )
    visits = materialize(
        results.groupBy(*LOCATION_KEYS, F.col("sample_day").alias("last_day")).agg(
            F.bool_or("exceeds").alias("was_exceeding")
        )
    )
    end_day = visits.agg(F.max("last_day")).scalar()
    return (
        visits.withColumn(
            "next_day",
            F.lead("last_day").over(
                Window.partitionBy(*LOCATION_KEYS).orderBy("last_day")
            ),
        )
        .withColumn("gap_days", F.datediff(F.coalesce("next_day", end_day), "last_day"))
        .filter(F.col("gap_days") > max_days)
        .select(*LOCATION_KEYS, "last_day", "next_day", "gap_days", "was_exceeding")
    )


def changes_since_last_visit(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Return the changes at each visit: first detections, new maxima, and action level crossings in either direction."""
    day_window = stages.series_window().orderBy("sample_day")
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    daily_df = stages.get_screened_series(open_tables(spark, source), spec).withColumns(
        {
            "previous_day": F.lag("sample_day").over(day_window),
            "previous_value": F.lag("result_value").over(day_window),
            "previous_exceeds": F.lag("exceeds").over(day_window),
            "earlier_peak": F.max(F.expr("IF(detected, result_value, NULL)")).over(
                preceding_window
            ),
        }
    )
    changes = daily_df.filter("previous_day IS NOT NULL").select(
        *SERIES_KEYS,
        "sample_day",
        as_double("result_value"),
        "previous_day",
        as_double("previous_value"),
        F.expr("detected AND earlier_peak IS NULL AS first_detection"),
        F.expr(
            "detected AND coalesce(result_value > earlier_peak, false) AS new_maximum"
        ),
        F.expr("exceeds AND NOT previous_exceeds AS became_exceeding"),
        F.expr("previous_exceeds AND NOT exceeds AS stopped_exceeding"),
    )
    return changes.filter(
        "first_detection OR new_maximum OR became_exceeding OR stopped_exceeding"
    )


def exceedance_episodes(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Return each series' runs of consecutive exceedances, with their start date, end date and peak value."""
    day_window = stages.series_window().orderBy("sample_day")
    daily_df = stages.get_screened_series(open_tables(spark, source), spec).filter(
        "action_level IS NOT NULL"
    )
    is_episode_start = F.col("exceeds") & ~F.lag("exceeds", default=False).over(
        day_window
    )
    # Non-exceeding days keep the number of the preceding episode.
    numbered_df = daily_df.withColumn("begins", is_episode_start).withColumn(
        "episode", F.count_if("begins").over(day_window)
    )
    return (
        numbered_df.filter("episode > 0")
        .groupBy("series_hash", *SERIES_KEYS, "episode")
        .agg(
            F.expr("min(sample_day) AS first_day"),
            F.expr("max(IF(exceeds, sample_day, NULL)) AS last_day"),
            F.expr("count_if(exceeds) AS day_count"),
            F.expr("double(max(IF(exceeds, result_value, NULL))) AS peak_value"),
            F.expr("min(IF(exceeds, NULL, sample_day)) AS ended_day"),
            F.expr("count_if(NOT exceeds) AS days_below_after"),
        )
        .drop("series_hash", "episode")
    )


def running_annual_average(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Screen each series' 365-day rolling mean against its action level, with non-detects at half their limit."""
    day_window = stages.series_window().orderBy(F.unix_date("sample_day"))
    cumulative_window = day_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expired_window = day_window.rangeBetween(Window.unboundedPreceding, -DAYS_IN_WINDOW)

    # Subtract two cumulative sums, because a sliding frame would be re-aggregated for every row.
    def rolling_count(condition: Column) -> Column:
        return F.count_if(condition).over(cumulative_window) - F.count_if(
            condition
        ).over(expired_window)

    value = cast_for_addition("result_value")
    daily_df = stages.get_screened_series(open_tables(spark, source), spec)
    daily_df = daily_df.withColumn(
        "doubled", value + F.when(F.col("detected"), value).otherwise(0)
    )
    expired_sum = F.coalesce(
        cast_for_addition(F.sum("doubled").over(expired_window)), F.lit(0)
    )
    rolling_totals = daily_df.withColumns(
        {
            "window_count": rolling_count(F.lit(True)),
            "detect_count": rolling_count(F.col("detected")),
            "doubled_sum": cast_for_addition(F.sum("doubled").over(cumulative_window))
            - expired_sum,
        }
    )
    reaches_action_level = ~is_scaled_greater(
        "action_level", 2 * F.col("window_count"), "doubled_sum", 1
    )
    return rolling_totals.select(
        *SERIES_KEYS,
        "sample_day",
        "window_count",
        F.expr("double(doubled_sum) / (2 * window_count) AS annual_average"),
        as_double("action_level"),
        F.coalesce(
            F.expr("detect_count > 0") & reaches_action_level, F.lit(False)
        ).alias("average_exceeds"),
    )
