"""Row-level result tables that the other jobs build on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.functions.numbers import as_double
from sitelabels.keys import LOCATION_KEYS, SERIES_KEYS
from sitelabels.operators.hot_groups import join_group_summary
from sitelabels.operators.labels import format_result_cells
from sitelabels.operators.results import (
    convert_results,
    join_sample_tests,
    join_location_details,
)
from sitelabels.plans.core import stages
from sitelabels.sources.tables import Source, open_tables
from sitelabels.spec import WATER, ReportSpec


def results_view(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Return one denormalised row per result, in the report unit and with map coordinates.

    Only the spec's facility, unit and coordinate type apply. Results without a matching test, sample or analyte
    are dropped; an unknown location or missing coordinates produce nulls.
    """
    tables = open_tables(spark, source).for_facility(spec.facility_id)
    locations = join_location_details(
        stages.load_coordinates(tables, spec), tables.read("locations")
    )
    locations = locations.withColumns(
        {name: F.col(name).cast("double") for name in ("x_coord", "y_coord")}
    )
    locations = tables.broadcast_if_small(locations, "locations", "coordinates")
    sample_tests = join_sample_tests(
        join_group_summary(tables.read("samples"), locations, LOCATION_KEYS, "left"),
        tables.read("tests"),
    )
    # Each test row now includes its location name, which roughly doubles its size.
    sample_tests = tables.broadcast_if_small(
        sample_tests, "samples", "tests", "locations", "coordinates", copies=2
    )
    results = stages.get_test_results(tables, sample_tests, tables.read("results"))
    return convert_results(
        results, tables.lookup("unit_factors"), F.lit(spec.units)
    ).select(
        "result_id",
        "facility_id",
        "sample_id",
        "test_id",
        "sys_sample_code",
        "sys_loc_code",
        "loc_name",
        "subfacility_code",
        "task_code",
        "sample_type_code",
        "matrix_code",
        "sample_date",
        "start_depth",
        "end_depth",
        "analytic_method",
        "fraction",
        "cas_rn",
        "chemical_name",
        "result_text",
        as_double("result_value"),
        "result_unit",
        "detect_flag",
        "reportable_result",
        "result_type_code",
        "validated_yn",
        "reporting_qualifier",
        "interpreted_qualifiers",
        "x_coord",
        "y_coord",
    )


def screened_results(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Return a method group's reportable target results, flagging detects at or above their action level."""
    return stages.get_screened_results(open_tables(spark, source), spec).select(
        "result_id",
        "facility_id",
        "sample_id",
        "sys_sample_code",
        "sys_loc_code",
        "task_code",
        "sample_type_code",
        "sample_date",
        "analytic_method",
        "fraction",
        "match_fraction",
        "cas_rn",
        "chemical_name",
        as_double("result_value"),
        "result_unit",
        "detect_flag",
        as_double("action_level"),
        "detected",
        "exceeds",
    )


def result_labels(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Return each screened result's label text, such as `< 1,234.5 J`, and its value, level and flag cells."""
    cells = format_result_cells(
        stages.get_screened_results(open_tables(spark, source), spec)
    )
    return cells.select(
        "result_id",
        "result_label",
        "label_cell",
        "value_cell",
        "level_cell",
        "detect_cell",
        "exceed_cell",
    )


def daily_values(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Return the governing result for each location, analyte, fraction and day.

    Across primary samples, field duplicates, depths and reruns, this is the highest detect, or the lowest
    non-detect limit if there are no detects.
    """
    tables = open_tables(spark, source)
    return stages.with_exceedance_flag(
        stages.get_daily_results(tables, spec, ["task_code"]), tables, spec
    ).select(
        *SERIES_KEYS,
        "sample_day",
        "result_id",
        "task_code",
        as_double("result_value"),
        as_double("action_level"),
        "detected",
        "exceeds",
        "candidate_count",
    )
