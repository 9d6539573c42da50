"""Trend tests and attenuation rates for each concentration series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.keys import SERIES_KEYS
from sitelabels.plans.core import stages
from sitelabels.sources.tables import Source, open_tables
from sitelabels.spec import WATER, ReportSpec

MIN_POINTS = 4
DAYS_PER_YEAR = 365.25

# Two-sided critical value of the standard normal distribution at the 5% significance level.
CRITICAL_Z = 1.96

# Decay rates this close to zero are treated as rounding error.
FLAT_RATE_TOLERANCE = 1e-9

# Store each value as its nearest double plus a residual, so that only equal decimals count as ties.
_POINT_STRUCT_EXPR = """named_struct(
    'day', unix_date(sample_day),
    'quarter', trunc(sample_day, 'quarter'),
    'detected', detect IS NOT NULL,
    'value', coalesce(double(detect), 0D),
    'rest', coalesce(double(CAST(detect AS DECIMAL(37,17)) - CAST(double(detect) AS DECIMAL(37,17))), 0D))"""

_LAST_POINT_PER_QUARTER_EXPR = (
    "filter(points, (point, i) -> NOT point.quarter <=> get(points, i + 1).quarter)"
)

_PAIRWISE_SLOPES_EXPR = """sort_array(flatten(transform(points, (a, i) -> transform(
    slice(points, i + 2, size(points)),
    b -> IF(a.value = b.value, b.rest - a.rest, b.value - a.value) / (b.day - a.day)))))"""

_TIE_CORRECTION_EXPR = """aggregate(
    transform(array_distinct(amounts), amount -> size(amounts) - size(array_remove(amounts, amount))),
    0L,
    (total, t) -> total + t * (t - 1L) * (2 * t + 5))"""


def concentration_trends(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Run the Mann-Kendall trend test on each series and estimate the trend's magnitude with Sen's slope.

    Each series is downsampled to the last sampled day of each quarter, and non-detects count as zero. This leaves
    at most four points per year, so the pairwise comparisons run on an array within a single row.
    """
    results = stages.filter_located_and_dated(
        stages.get_comparable_results(open_tables(spark, source), spec)
    )
    daily_df = results.groupBy(*SERIES_KEYS, "sample_day").agg(
        F.expr("max(IF(detected, result_value, NULL)) AS detect")
    )
    series = (
        daily_df.withColumn("point", F.expr(_POINT_STRUCT_EXPR))
        .groupBy(*SERIES_KEYS)
        .agg(F.sort_array(F.collect_list("point")).alias("points"))
        .withColumn("points", F.expr(_LAST_POINT_PER_QUARTER_EXPR))
        .filter(
            f"size(points) >= {MIN_POINTS} AND array_contains(points.detected, true)"
        )
    )
    trend_stats = series.selectExpr(
        *SERIES_KEYS,
        "bigint(size(points)) AS n",
        f"{_PAIRWISE_SLOPES_EXPR} AS slopes",
        "arrays_zip(points.value, points.rest) AS amounts",
    ).selectExpr(
        *SERIES_KEYS,
        "n",
        "aggregate(slopes, 0L, (total, slope) -> total + bigint(signum(slope))) AS s",
        f"(n * (n - 1) * (2 * n + 5) - {_TIE_CORRECTION_EXPR}) / 18 AS variance",
        "(slopes[(size(slopes) - 1) div 2] + slopes[size(slopes) div 2]) / 2 AS median_slope",
    )
    return trend_stats.withColumn(
        "z_score", F.expr("IF(s = 0, 0D, (s - signum(s)) / sqrt(variance))")
    ).selectExpr(
        *SERIES_KEYS,
        "n AS point_count",
        "s AS s_statistic",
        "z_score",
        f"IF(abs(z_score) < {CRITICAL_Z}, 'none', IF(z_score > 0, 'increasing', 'decreasing')) AS trend",
        f"median_slope * {DAYS_PER_YEAR} AS sen_slope",
    )


def attenuation_rates(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Fit first-order decay to each series' detects, and project when it will fall below its action level."""
    tables = open_tables(spark, source)
    points = stages.get_daily_detects(tables, spec).selectExpr(
        "*",
        "ln(result_value) AS log_value",
        f"unix_date(sample_day) / {DAYS_PER_YEAR}D AS years",
    )
    regressions = (
        points.groupBy(*SERIES_KEYS)
        .agg(
            F.expr("count(*) AS point_count"),
            F.expr("min(result_value) < max(result_value) AS varies"),
            F.expr("regr_slope(log_value, years) AS slope"),
            F.expr("avg(log_value) AS mean_log"),
            F.expr("max(years) - avg(years) AS years_past_mean"),
        )
        .filter(f"point_count >= {MIN_POINTS} AND varies")
    )
    fitted = stages.with_action_level(regressions, tables, spec).selectExpr(
        "*",
        f"IF(abs(slope) <= {FLAT_RATE_TOLERANCE}, 0D, -slope) AS decay_per_year",
        "exp(mean_log + slope * years_past_mean) AS fitted_last",
        "IF(action_level > 0, double(action_level), NULL) AS level",
    )
    return fitted.selectExpr(
        *SERIES_KEYS,
        "point_count",
        "decay_per_year",
        "fitted_last",
        "IF(decay_per_year > 0, ln(2) / decay_per_year, NULL) AS half_life_years",
        """CASE WHEN fitted_last <= level THEN 0D
                WHEN decay_per_year > 0 THEN ln(fitted_last / level) / decay_per_year END AS years_to_level""",
    )
