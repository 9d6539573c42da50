"""Consistency checks between related laboratory results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.functions.numbers import cast_for_addition, as_double, is_scaled_greater
from sitelabels.keys import SERIES_KEYS
from sitelabels.operators.governing import (
    select_governing_results,
    governing_value,
    governing_values,
)
from sitelabels.operators.hot_groups import join_group_summary, compute_median_bounds
from sitelabels.operators.results import convert_results, join_sample_tests
from sitelabels.operators.selection import (
    filter_reportable,
    filter_sample_types,
    filter_target_results,
)
from sitelabels.plans.core import stages
from sitelabels.sources.tables import Source, open_tables
from sitelabels.sources.workspace import materialize
from sitelabels.spec import WATER, ReportSpec

# Acceptance limits.
MAX_PERCENT_DIFFERENCE = 30
MAX_DISSOLVED_PERCENT = 120
BLANK_MULTIPLE = 5
OUTLIER_MULTIPLE = 100
MIN_HISTORY = 5

# Trip blanks and equipment blanks.
BLANK_SAMPLE_TYPES = ("TB", "EB")


def field_duplicate_precision(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Compare each field duplicate with its primary sample per analyte, using relative percent difference (RPD)."""
    tables = open_tables(spark, source)
    primary_code = F.expr(
        "IF(sample_type_code = 'FD', parent_sample_code, sys_sample_code)"
    )

    def filter_paired_samples(samples: DataFrame) -> DataFrame:
        keyed_samples = samples.withColumn("primary_code", primary_code)
        duplicate_keys = (
            keyed_samples.filter("sample_type_code = 'FD'")
            .select("facility_id", "primary_code")
            .distinct()
        )
        return join_group_summary(
            keyed_samples, duplicate_keys, ["facility_id", "primary_code"], "left_semi"
        )

    join_keys = ["facility_id", "primary_code", "cas_rn", "match_fraction"]
    results = stages.get_comparable_results(
        tables.where_samples(filter_paired_samples), spec
    ).filter("result_value > 0")
    governing_results = materialize(
        governing_values(results, ["sample_id", "sample_type_code", *join_keys])
    )

    def select_sample_type(sample_type: str, role: str) -> DataFrame:
        return governing_results.filter(
            F.col("sample_type_code") == sample_type
        ).selectExpr(
            *join_keys,
            f"sample_id AS {role}_sample_id",
            f"result_value AS {role}_value",
            f"detected AS {role}_detected",
        )

    pairs = (
        select_sample_type("FD", "duplicate")
        .join(select_sample_type("N", "primary"), join_keys)
        .filter("duplicate_detected OR primary_detected")
    )
    both_detected = F.expr("duplicate_detected AND primary_detected")
    primary = cast_for_addition("primary_value")
    duplicate = cast_for_addition("duplicate_value")
    abs_diff = F.greatest(primary, duplicate) - F.least(primary, duplicate)
    total = primary + duplicate
    exceeds_rpd_limit = is_scaled_greater(abs_diff, 200, total, MAX_PERCENT_DIFFERENCE)
    return pairs.select(
        "duplicate_sample_id",
        "cas_rn",
        "match_fraction",
        "facility_id",
        "primary_sample_id",
        as_double("primary_value"),
        as_double("duplicate_value"),
        F.when(
            both_detected, 200 * abs_diff.cast("double") / total.cast("double")
        ).alias("percent_difference"),
        F.when(~both_detected, "one_sided")
        .when(exceeds_rpd_limit, "fail")
        .otherwise("pass")
        .alias("outcome"),
    )


def dissolved_above_total(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Pair each dissolved detect with its total result, and flag those above `MAX_DISSOLVED_PERCENT` of the total."""
    tables = open_tables(spark, source)
    dissolved_analytes = stages.load_group_members(tables, spec).filter(
        "match_fraction = 'D'"
    )
    candidates = tables.read("results").join(dissolved_analytes, "cas_rn", "left_semi")
    results = stages.get_comparable_results(tables.substitute(results=candidates), spec)
    pairs = (
        results.filter("result_value > 0 AND (detected OR match_fraction = 'T')")
        .groupBy("sample_id", "cas_rn", "facility_id")
        .agg(
            F.expr(
                "max(IF(match_fraction = 'D', result_value, NULL)) AS dissolved_value"
            ),
            governing_value(among="match_fraction = 'T'").alias("total_value"),
            F.expr("bool_or(match_fraction = 'T' AND detected) AS total_detected"),
        )
        .filter("dissolved_value IS NOT NULL AND total_value IS NOT NULL")
    )
    return pairs.select(
        "sample_id",
        "cas_rn",
        "facility_id",
        as_double("dissolved_value"),
        as_double("total_value"),
        "total_detected",
        F.expr("double(dissolved_value) / double(total_value) AS dissolved_ratio"),
        is_scaled_greater(
            "dissolved_value", 100, "total_value", MAX_DISSOLVED_PERCENT
        ).alias("implausible"),
    )


def blank_contamination(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Return detects whose analyte was also found in a same-day blank, flagging possible blank contamination."""
    tables = open_tables(spark, source).for_facility(spec.facility_id)
    join_keys = ["sample_day", "facility_id", "cas_rn"]

    def get_dated_detects(df: DataFrame) -> DataFrame:
        return stages.with_sample_day(
            stages.filter_report_unit(df, spec).filter(
                "detected AND sample_date IS NOT NULL"
            )
        )

    blank_samples = filter_sample_types(tables.read("samples"), BLANK_SAMPLE_TYPES)
    reportable = filter_target_results(
        filter_reportable(tables.read("results"), spec.reportable)
    )
    blank_results = stages.get_test_results(
        tables, join_sample_tests(blank_samples, tables.read("tests")), reportable
    )
    blank_detects = get_dated_detects(
        convert_results(blank_results, tables.lookup("unit_factors"), F.lit(spec.units))
    )
    max_blanks = select_governing_results(
        blank_detects.filter("result_value > 0"), join_keys
    ).selectExpr(
        *join_keys, "result_id AS blank_result_id", "result_value AS blank_value"
    )
    return join_group_summary(
        get_dated_detects(stages.get_converted_results(tables, spec)),
        max_blanks,
        join_keys,
    ).select(
        "result_id",
        "facility_id",
        "sample_id",
        "cas_rn",
        "sample_day",
        as_double("result_value"),
        "blank_result_id",
        as_double("blank_value"),
        (~is_scaled_greater("result_value", 1, "blank_value", BLANK_MULTIPLE)).alias(
            "suspect"
        ),
    )


def competing_results(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Find analytes reported more than once for a sample, which would print twice, and check whether they agree.

    Duplicates are rare, so a cheap count finds the duplicate keys before their results are compared.
    """
    tables = open_tables(spark, source)
    keys = ["sample_id", "cas_rn", "match_fraction", "facility_id"]
    duplicate_keys = materialize(
        stages.get_selected_results(tables, spec)
        .groupBy(*keys)
        .count()
        .filter("count > 1")
    )
    filtered_tables = tables.where_samples(
        lambda samples: samples.join(duplicate_keys, "sample_id", "left_semi")
    )
    duplicate_stats = (
        join_group_summary(
            stages.get_screened_results(filtered_tables, spec),
            duplicate_keys,
            keys,
            "left_semi",
        )
        .withColumn("finding", F.struct("detect_flag", "result_unit", "result_value"))
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS result_count"),
            F.expr("count(DISTINCT test_id) AS test_count"),
            F.expr("bigint(size(collect_set(analytic_method))) AS method_count"),
            F.expr("min(finding) = max(finding) AS agree"),
            F.expr("min(exceeds) != max(exceeds) AS flag_conflict"),
            F.expr("max(struct(loaded_at, result_id)).result_id AS newest_result_id"),
        )
    )
    return duplicate_stats.selectExpr(
        *keys,
        "result_count",
        "test_count",
        "method_count",
        """CASE WHEN method_count > 1 THEN 'several_methods'
                WHEN test_count > 1 THEN 'rerun'
                ELSE 'reloaded' END AS cause""",
        "agree",
        "flag_conflict",
        "newest_result_id",
    )


def suspect_results(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Find outlier detects at least 100x above or below their series median, suggesting a unit or decimal error.

    Only series whose min and max differ by that factor can contain an outlier, so few need an exact median.
    """
    results = stages.get_comparable_results(open_tables(spark, source), spec)
    detects = results.filter(
        "detected AND result_value > 0 AND sys_loc_code IS NOT NULL"
    )
    detects = materialize(detects.select("result_id", *SERIES_KEYS, "result_value"))
    series_stats = detects.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("detect_count"),
        F.min("result_value").alias("lowest"),
        F.max("result_value").alias("highest"),
    )
    candidate_series = series_stats.filter(
        (F.col("detect_count") >= MIN_HISTORY)
        & ~is_scaled_greater("lowest", OUTLIER_MULTIPLE, "highest", 1)
    )
    candidates = materialize(
        join_group_summary(
            detects, candidate_series.drop("lowest", "highest"), SERIES_KEYS
        )
    )
    histogram = candidates.groupBy(*SERIES_KEYS, "result_value").agg(
        F.count("*").alias("copies")
    )
    with_medians = join_group_summary(
        candidates,
        compute_median_bounds(histogram, SERIES_KEYS, "result_value", "copies"),
        SERIES_KEYS,
    )

    twice_median = cast_for_addition("lower_middle") + cast_for_addition("upper_middle")
    is_high_outlier = ~is_scaled_greater(
        twice_median, OUTLIER_MULTIPLE, "result_value", 2
    )
    is_low_outlier = ~is_scaled_greater(
        "result_value", 2 * OUTLIER_MULTIPLE, twice_median, 1
    )
    return with_medians.filter(is_high_outlier | is_low_outlier).select(
        "result_id",
        *SERIES_KEYS,
        as_double("result_value"),
        (twice_median.cast("double") / 2).alias("median_value"),
        "detect_count",
        F.when(is_high_outlier, "high").otherwise("low").alias("direction"),
    )
