"""Summaries by analyte and by chemical family."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.functions.numbers import cast_for_addition, as_double
from sitelabels.keys import LOCATION_KEYS, SITE_ANALYTE_KEYS
from sitelabels.operators.governing import governing_values
from sitelabels.operators.hot_groups import join_group_summary, compute_median_bounds
from sitelabels.plans.core import stages
from sitelabels.sources.tables import Source, open_tables
from sitelabels.sources.workspace import materialize
from sitelabels.spec import SOILS, WATER, ReportSpec


def analyte_summary(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Summarize detection frequency, concentration range and exceedances per site, analyte, fraction and unit."""
    group_keys = [*SITE_ANALYTE_KEYS, "result_unit"]
    # Pre-aggregate once so the summary statistics and the exact median share a single scan of the results.
    preaggregated = materialize(
        stages.get_screened_results(open_tables(spark, source), spec)
        .groupBy(
            *group_keys,
            "sys_loc_code",
            F.expr("IF(detected, result_value, NULL) AS detect_value"),
        )
        .agg(
            F.expr("count(*) AS results"),
            F.expr("count_if(detected) AS detects"),
            F.expr("count_if(exceeds) AS exceedances"),
            F.expr("min(result_id) AS first_id"),
            F.expr("min(IF(detect_flag = 'N', result_value, NULL)) AS min_limit"),
            F.expr("max(IF(detect_flag = 'N', result_value, NULL)) AS max_limit"),
        )
    )
    counts = preaggregated.groupBy(*group_keys).agg(
        F.expr("sum(results) AS result_count"),
        F.expr("sum(detects) AS detect_count"),
        F.expr("sum(exceedances) AS exceed_count"),
        F.expr("count(DISTINCT sys_loc_code) AS location_count"),
        F.expr("min(min_limit) AS min_limit"),
        F.expr("max(max_limit) AS max_limit"),
    )
    histogram = (
        preaggregated.filter("detect_value IS NOT NULL")
        .groupBy("detect_value", *group_keys)
        .agg(
            F.expr("sum(detects) AS detects"),
            F.expr("min_by(sys_loc_code, first_id) AS first_location"),
        )
    )
    aggregates = [
        F.expr("min(detect_value) AS min_detect"),
        F.expr("sum(double(detect_value) * detects) / sum(detects) AS mean_detect"),
        F.expr("max(detect_value) AS max_detect"),
        F.expr("max_by(first_location, detect_value) AS max_location"),
    ]
    detect_stats = compute_median_bounds(
        histogram, group_keys, "detect_value", "detects", *aggregates
    )
    return join_group_summary(counts, detect_stats, group_keys, "left").select(
        *group_keys,
        "result_count",
        "detect_count",
        "exceed_count",
        "location_count",
        F.expr("detect_count / result_count AS detect_frequency"),
        as_double("min_detect"),
        (
            (
                cast_for_addition("lower_middle") + cast_for_addition("upper_middle")
            ).cast("double")
            / 2
        ).alias("median_detect"),
        "mean_detect",
        as_double("max_detect"),
        "max_location",
        as_double("min_limit"),
        as_double("max_limit"),
    )


def toxic_equivalents(
    spark: SparkSession, source: Source, spec: ReportSpec = SOILS
) -> DataFrame:
    """Compute each sample's toxic equivalent (TEQ), with non-detects at zero, half and the full limit.

    Results are deduplicated to one governing value per sample and analyte, so reruns and repeats are not
    double-counted.
    """
    results = stages.get_comparable_results(open_tables(spark, source), spec).filter(
        "equivalence_factor IS NOT NULL"
    )
    analytes = governing_values(
        results, ["sample_id", *LOCATION_KEYS, "cas_rn", "equivalence_factor"]
    )
    weighted = analytes.selectExpr(
        "*", "double(equivalence_factor) * double(result_value) AS equivalent"
    )
    return weighted.groupBy("sample_id", *LOCATION_KEYS).agg(
        F.expr("count(*) AS analyte_count"),
        F.expr("count_if(detected) AS detect_count"),
        F.expr("sum(IF(detected, equivalent, 0)) AS equivalent_zero"),
        F.expr("sum(IF(detected, equivalent, equivalent / 2)) AS equivalent_half"),
        F.expr("sum(equivalent) AS equivalent_full"),
    )
