"""Shared pipeline stages: select results, convert them to the report unit and screen them against action levels.

Each stage adds joins to the previous one, so a job should use the earliest stage that has the columns it needs.
Values and levels are exact decimals throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sitelabels.functions.codes import unit_key
from sitelabels.keys import SERIES_KEYS
from sitelabels.operators.governing import select_governing_results, governing_values
from sitelabels.operators.results import (
    convert_results,
    join_sample_results,
    join_sample_tests,
    get_location_coordinates,
)
from sitelabels.operators.screening import (
    flag_detects,
    flag_exceedances,
    join_screening_levels,
    filter_level_set,
    convert_action_levels,
)
from sitelabels.operators.selection import (
    filter_detect_mode,
    filter_reportable,
    filter_sample_types,
    filter_target_results,
    filter_tasks,
    join_method_group,
    get_method_group_members,
)
from sitelabels.sources.tables import LabTables
from sitelabels.spec import ReportableTest, ReportSpec


def load_group_members(tables: LabTables, spec: ReportSpec) -> DataFrame:
    """Load the members of the spec's method group, with a broadcast hint if the table is small."""
    members = get_method_group_members(
        tables.read("method_groups"),
        tables.read("analytes"),
        spec.method_group,
        spec.chemicals,
    )
    return tables.broadcast_if_small(members, "method_groups")


def load_screening_levels(tables: LabTables, spec: ReportSpec) -> DataFrame:
    """Load the spec's screening levels in the report unit, with a broadcast hint if the table is small."""
    selected_levels = filter_level_set(tables.read("action_levels"), spec.level_set)
    levels = convert_action_levels(
        selected_levels, tables.lookup("unit_factors"), F.lit(spec.units)
    )
    return tables.broadcast_if_small(levels, "action_levels")


def load_coordinates(tables: LabTables, spec: ReportSpec) -> DataFrame:
    """Load the `x_coord` and `y_coord` of each location in the spec's coordinate system."""
    return get_location_coordinates(
        tables.for_facility(spec.facility_id).read("coordinates"), spec.coord_type
    )


def get_test_results(
    tables: LabTables, sample_tests: DataFrame, results: DataFrame
) -> DataFrame:
    """Return the results of the given tests, with their test, sample and analyte columns and a `detected` flag."""
    return flag_detects(
        join_sample_results(sample_tests, results, tables.lookup("analytes"))
    )


def get_member_results(
    tables: LabTables,
    samples: DataFrame,
    members: DataFrame,
    reportable: ReportableTest | None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the given samples' reportable target results that belong to a method group.

    The membership key spans tests and results, so each side is pre-filtered with a semi join on its part of the key.
    A shuffle hash join with the tests as the build side avoids sorting the results. The partition count depends on
    both tables, since each task holds its tests in the hash table and its joined results in the next shuffle's buffer.
    """
    # A scope can repeat each test many times, so the source table sizes do not bound the join size.
    use_broadcast = not scope and tables.are_small("samples", "tests")
    use_shuffle_hash = not (scope or use_broadcast or tables.substitutes)
    tests = tables.read("tests")
    if use_shuffle_hash:
        repartitioned_tests = tables.spread_if_large(
            tests, "tests", "sample_id", "facility_id"
        )
        if repartitioned_tests is not tests:
            # Force a sort-merge join, as Spark might still broadcast the samples based on their compressed size.
            tests = repartitioned_tests
            samples = samples.hint("merge")
    sample_tests = join_sample_tests(samples, tests)
    sample_tests = sample_tests.join(
        members, [*scope, "analytic_method", "match_fraction"], "left_semi"
    )
    if use_shuffle_hash:
        sample_tests = tables.spread_if_large(
            sample_tests, "tests", "test_id", "facility_id", joined_to="results"
        )
        sample_tests = sample_tests.hint("shuffle_hash")
    elif use_broadcast:
        # Spark overestimates join output size and would otherwise prefer to broadcast the much larger results table.
        sample_tests = F.broadcast(sample_tests)
    results = filter_target_results(
        filter_reportable(tables.read("results"), reportable)
    )
    results = results.join(members, "cas_rn", "left_semi")
    return join_method_group(
        get_test_results(tables, sample_tests, results), members, scope
    )


def get_selected_results(tables: LabTables, spec: ReportSpec) -> DataFrame:
    """Return the results of primary samples and field duplicates in the spec's tasks and method group."""
    tables = tables.for_facility(spec.facility_id)
    samples = filter_sample_types(filter_tasks(tables.read("samples"), spec.tasks))
    return get_member_results(
        tables, samples, load_group_members(tables, spec), spec.reportable
    )


def get_converted_results(tables: LabTables, spec: ReportSpec) -> DataFrame:
    """Return the selected results with `result_value`, converted to the report unit where possible."""
    return convert_results(
        get_selected_results(tables, spec),
        tables.lookup("unit_factors"),
        F.lit(spec.units),
    )


def get_screened_results(tables: LabTables, spec: ReportSpec) -> DataFrame:
    """Return the converted results with `action_level` and `exceeds`."""
    return flag_exceedances(
        join_screening_levels(
            get_converted_results(tables, spec), load_screening_levels(tables, spec)
        )
    )


def filter_report_unit(rows: DataFrame, spec: ReportSpec) -> DataFrame:
    """Keep the converted rows that have a non-null value in the report unit."""
    return rows.filter(unit_key("result_unit") == unit_key(F.lit(spec.units))).filter(
        "result_value IS NOT NULL"
    )


def get_comparable_results(tables: LabTables, spec: ReportSpec) -> DataFrame:
    """Return the detects and non-detects that have a value in the report unit and so can be compared."""
    return filter_report_unit(
        filter_detect_mode(get_converted_results(tables, spec)), spec
    )


def with_action_level(
    rows: DataFrame, tables: LabTables, spec: ReportSpec
) -> DataFrame:
    """Add `action_level` to rows aggregated from `get_comparable_results`. Joining late keeps it out of the shuffle."""
    rows_with_unit = rows.withColumn("result_unit", F.lit(spec.units).cast("string"))
    return join_screening_levels(rows_with_unit, load_screening_levels(tables, spec))


def with_exceedance_flag(
    rows: DataFrame, tables: LabTables, spec: ReportSpec
) -> DataFrame:
    """Add `action_level` and `exceeds` to governing rows."""
    return flag_exceedances(with_action_level(rows, tables, spec))


def with_sample_day(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("*", "CAST(sample_date AS DATE) AS sample_day")


def filter_located_and_dated(rows: DataFrame) -> DataFrame:
    """Keep the rows that have a location and a date, and add their calendar day as `sample_day`."""
    return with_sample_day(
        rows.filter("sys_loc_code IS NOT NULL AND sample_date IS NOT NULL")
    )


def get_daily_series(tables: LabTables, spec: ReportSpec) -> DataFrame:
    """Return the governing value for each series and sample day.

    Each series has at most one output row per calendar day, so windows over it are safe even for skewed locations.
    Few results share a day, so partial aggregation is skipped: rows are shuffled first, into partitions of bounded size.
    """
    keys = [*SERIES_KEYS, "sample_day"]
    results = filter_located_and_dated(get_comparable_results(tables, spec))
    num_partitions = tables.for_facility(spec.facility_id).tasks_for("results")
    return governing_values(results.repartition(num_partitions, *keys), keys)


def get_screened_series(tables: LabTables, spec: ReportSpec) -> DataFrame:
    """Return `get_daily_series` rows with `action_level` and `exceeds`, partitioned for `series_window`."""
    return repartition_by_series(
        with_exceedance_flag(get_daily_series(tables, spec), tables, spec), tables, spec
    )


def repartition_by_series(
    days: DataFrame, tables: LabTables, spec: ReportSpec
) -> DataFrame:
    """Repartition daily rows by series hash for `series_window`, keeping the partition size bounded."""
    num_partitions = tables.for_facility(spec.facility_id).tasks_for("results")
    return days.withColumn("series_hash", F.xxhash64(*SERIES_KEYS)).repartition(
        num_partitions, "series_hash"
    )


def series_window() -> WindowSpec:
    """Return a window partitioned by series. Putting the hash first avoids most string comparisons in the sort."""
    return Window.partitionBy("series_hash", *SERIES_KEYS)


def get_daily_detects(tables: LabTables, spec: ReportSpec) -> DataFrame:
    """Return the highest positive detect for each series and day. The detect filter is pushed down to the scan."""
    detects = filter_located_and_dated(get_comparable_results(tables, spec)).filter(
        "detected AND result_value > 0"
    )
    return detects.groupBy(*SERIES_KEYS, "sample_day").agg(
        F.max("result_value").alias("result_value")
    )


def get_daily_results(
    tables: LabTables, spec: ReportSpec, carry: Sequence[str] = ()
) -> DataFrame:
    """Return `get_daily_series` rows with the ID and the `carry` columns of each governing result."""
    return select_governing_results(
        filter_located_and_dated(get_comparable_results(tables, spec)),
        ["sample_day", *SERIES_KEYS],
        carry,
    )
