"""Completeness checks for inconclusive or missing laboratory results.

The analyte sets built with `collect_set` are bounded by the size of the method group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.functions.codes import join_codes
from sitelabels.keys import LOCATION_KEYS
from sitelabels.plans.core import stages
from sitelabels.sources.tables import Source, open_tables
from sitelabels.spec import WATER, ReportSpec


def limits_above_level(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Find samples with non-detects that are inconclusive because the reporting limit exceeds the action level."""
    results = stages.get_screened_results(open_tables(spark, source), spec).selectExpr(
        "*",
        "detect_flag = 'N' AND action_level > 0 AND result_value > action_level AS blind",
        "detected OR (detect_flag = 'N' AND result_value <= action_level) AS conclusive",
    )
    sample_stats = results.groupBy("sample_id", *LOCATION_KEYS).agg(
        F.expr("count_if(blind) AS blind_count"),
        F.expr("collect_set(IF(blind, cas_rn, NULL)) AS blind_set"),
        F.expr("collect_set(IF(conclusive, cas_rn, NULL)) AS resolved_set"),
        F.expr(
            "max(IF(blind, double(result_value) / double(action_level), NULL)) AS worst_ratio"
        ),
        F.expr("NOT bool_or(detected) AS looks_clean"),
    )
    return sample_stats.filter("blind_count > 0").select(
        "sample_id",
        *LOCATION_KEYS,
        "blind_count",
        join_codes("blind_set").alias("blind_analytes"),
        "worst_ratio",
        F.expr(
            "bigint(size(array_except(blind_set, resolved_set))) AS unresolved_count"
        ),
        "looks_clean",
    )


def missing_group_members(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Find analyses that are missing analytes the method group lists for their method and fraction."""
    tables = open_tables(spark, source)
    method_keys = ["analytic_method", "match_fraction"]
    analysis_keys = ["sample_id", *method_keys, "facility_id", "task_code"]
    expected = (
        stages.load_group_members(tables, spec)
        .groupBy(*method_keys)
        .agg(F.collect_set("cas_rn").alias("expected"))
    )
    reported = (
        stages.get_selected_results(tables, spec)
        .groupBy(*analysis_keys)
        .agg(F.collect_set("cas_rn").alias("reported"))
    )
    joined = reported.join(
        tables.broadcast_if_small(expected, "method_groups"), method_keys
    )
    return joined.filter("size(reported) < size(expected)").select(
        *analysis_keys,
        F.expr("bigint(size(expected)) AS expected_count"),
        F.expr("bigint(size(reported)) AS reported_count"),
        join_codes(F.array_except("expected", "reported")).alias("missing_analytes"),
    )
