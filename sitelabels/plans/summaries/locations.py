"""Summaries by location and area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelabels.functions.numbers import as_double
from sitelabels.keys import LOCATION_KEYS
from sitelabels.operators.governing import select_governing_results
from sitelabels.operators.results import join_coordinates, join_locations
from sitelabels.operators.screening import filter_exceedances
from sitelabels.plans.core import stages
from sitelabels.sources.tables import Source, open_tables
from sitelabels.spec import WATER, ReportSpec


def classify_locations(screened_df: DataFrame) -> DataFrame:
    """Return one row per sampled location with its `status` and `peak_ratio`.

    `peak_ratio` is the highest ratio of a detected result to its action level, as an exact decimal.
    """
    ratio_expr = "IF(detected AND action_level > 0, round(result_value / action_level, 6), NULL) AS ratio"
    ratios_df = screened_df.filter("sys_loc_code IS NOT NULL").selectExpr(
        "*", ratio_expr
    )
    status = (
        F.when(F.bool_or("exceeds"), "exceeding")
        .when(F.bool_or("detected"), "detected")
        .otherwise("clean")
    )
    return ratios_df.groupBy(*LOCATION_KEYS).agg(
        status.alias("status"),
        F.expr("max(ratio) AS peak_ratio"),
        F.expr(
            "min(IF(ratio IS NOT NULL, struct(-ratio, cas_rn), NULL)).cas_rn AS driver_cas_rn"
        ),
        F.expr("count(DISTINCT sample_id) AS sample_count"),
        F.expr("CAST(max(sample_date) AS DATE) AS last_day"),
    )


def location_status(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Return each sampled location's map status and the analyte with the highest ratio to its action level."""
    tables = open_tables(spark, source)
    return join_coordinates(
        classify_locations(stages.get_screened_results(tables, spec)),
        stages.load_coordinates(tables, spec),
    ).select(
        *LOCATION_KEYS,
        "status",
        as_double("peak_ratio"),
        "driver_cas_rn",
        "sample_count",
        "last_day",
        as_double("x_coord"),
        as_double("y_coord"),
    )


def top_exceedance_locations(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER, top_n: int = 5
) -> DataFrame:
    """Return the top `top_n` locations per facility and analyte, ranked by their highest exceeding result."""
    exceedances_df = stages.filter_report_unit(
        filter_exceedances(
            stages.get_screened_results(open_tables(spark, source), spec)
        ),
        spec,
    )
    located_df = stages.with_sample_day(
        exceedances_df.filter("sys_loc_code IS NOT NULL")
    )
    peaks_df = select_governing_results(
        located_df, [*LOCATION_KEYS, "cas_rn"], ["action_level", "sample_day"]
    )
    # Spark also applies the rank limit before the shuffle, so each task shuffles only a few rows of a large facility.
    rank_window = Window.partitionBy("facility_id", "cas_rn").orderBy(
        F.desc("result_value"), "sys_loc_code"
    )
    ranked_df = peaks_df.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    return ranked_df.select(
        "facility_id",
        "cas_rn",
        "place",
        "sys_loc_code",
        "result_id",
        as_double("result_value"),
        as_double("action_level"),
        "sample_day",
        F.col("candidate_count").alias("exceed_count"),
    )


def area_rollup(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Count samples, locations and exceedances per sampling event and area, with subtotals up to portfolio level.

    Pre-aggregating by sample and then by location replaces every distinct count with a plain sum.
    """
    tables = open_tables(spark, source).for_facility(spec.facility_id)
    sample_counts_df = (
        stages.get_screened_results(tables, spec)
        .groupBy("sample_id", *LOCATION_KEYS, "task_code")
        .agg(
            F.count("*").alias("result_count"),
            F.count_if("exceeds").alias("exceed_count"),
            F.bool_or("detected").alias("detected"),
        )
    )
    # Selected results always have a `task_code`, so a null marks a location's subtotal across all task codes.
    location_counts_df = sample_counts_df.groupingSets(
        [[*LOCATION_KEYS, "task_code"], LOCATION_KEYS], *LOCATION_KEYS, "task_code"
    ).agg(
        F.sum("result_count").alias("result_count"),
        F.sum("exceed_count").alias("exceed_count"),
        F.count("*").alias("sample_count"),
        F.count_if("detected").alias("detected_samples"),
    )
    rollup_levels = F.expr(
        "explode(IF(task_code IS NULL, array('area', 'facility', 'all'), array('task')))"
    )
    return (
        join_locations(location_counts_df, tables.read("locations"))
        .withColumn("total_level", rollup_levels)
        .groupBy(
            "total_level",
            F.expr("IF(total_level = 'all', NULL, facility_id) AS facility_id"),
            F.expr(
                "IF(total_level IN ('task', 'area'), subfacility_code, NULL) AS subfacility_code"
            ),
            "task_code",
        )
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (
                    "result_count",
                    "exceed_count",
                    "sample_count",
                    "detected_samples",
                )
            ),
            F.expr("count(sys_loc_code) AS location_count"),
            F.expr(
                "count_if(sys_loc_code IS NOT NULL AND exceed_count > 0) AS exceeding_locations"
            ),
        )
    )
