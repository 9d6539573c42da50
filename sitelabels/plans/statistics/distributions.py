"""Concentration distributions per site, analyte and fraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelabels.keys import SITE_ANALYTE_KEYS
from sitelabels.operators.kaplan_meier import compute_kaplan_meier_means
from sitelabels.operators.lognormal import fit_lognormal
from sitelabels.operators.trimming import trim_high_outliers
from sitelabels.plans.core import stages
from sitelabels.sources.tables import Source, open_tables
from sitelabels.spec import WATER, ReportSpec

MIN_DISTINCT_DETECTS = 5
MIN_BACKGROUND_VALUES = 8

# 95th percentile of the standard normal distribution.
UPPER_95_Z = 1.645


def censored_means(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Compute site-wide Kaplan-Meier means, treating non-detects as censored rather than imputing values.

    The conventional mean, which substitutes half the limit for each non-detect, is included for comparison.
    """
    return compute_kaplan_meier_means(
        stages.get_daily_series(open_tables(spark, source), spec), SITE_ANALYTE_KEYS
    )


def censored_lognormal_fit(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Fit a lognormal distribution by maximum likelihood, treating each non-detect as left-censored at its limit."""
    daily_values = stages.get_daily_series(open_tables(spark, source), spec).filter(
        "result_value > 0"
    )
    return fit_lognormal(
        daily_values, SITE_ANALYTE_KEYS, MIN_DISTINCT_DETECTS
    ).selectExpr(
        *SITE_ANALYTE_KEYS,
        "value_count",
        "detect_count",
        "exp(log_mean) AS geometric_mean",
        "log_sd",
        f"exp(log_mean + {UPPER_95_Z} * log_sd) AS upper_95",
    )


def background_thresholds(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Estimate site background thresholds by trimming high outliers, as an alternative to published levels."""
    detects = stages.get_daily_detects(open_tables(spark, source), spec)
    return trim_high_outliers(
        detects, SITE_ANALYTE_KEYS, MIN_BACKGROUND_VALUES
    ).selectExpr(
        *SITE_ANALYTE_KEYS,
        "value_count",
        "kept_count",
        "trims AS round_count",
        "exp(log_mean) AS geometric_mean",
        "exp(cutoff) AS background_threshold",
    )
