"""The main map-label report, listing the detected analytes in each sample."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.functions.labels import NO_VALUE
from sitelabels.operators.layout import (
    LabelStyle,
    add_location_widths,
    assign_slots,
    assign_slots_long,
    pivot_slots,
    split_units,
    build_slot_entry,
)
from sitelabels.operators.nondetects import (
    get_all_nondetect_samples,
    detect_count_aggregates,
    is_all_nondetect,
    placeholder_rows,
)
from sitelabels.operators.selection import is_validated
from sitelabels.plans.core import stages
from sitelabels.plans.reports.report import (
    SAMPLE_HEADER,
    LabelReport,
    format_headers,
    long_table,
    long_table_detail_columns,
)
from sitelabels.sources.label_tables import write_label_table
from sitelabels.sources.tables import LabTables, Source, open_tables
from sitelabels.sources.workspace import materialize
from sitelabels.spec import VOLATILES, ReportSpec

DETECTS_STYLE = LabelStyle(
    header=(
        "facility_id",
        "sample_id",
        "task_code",
        "mth_grp_name",
        "sys_sample_code",
        "sys_loc_code",
        "sample_type",
        "sample_date",
        "x_coord",
        "y_coord",
        "units",
    ),
    pad_labels=False,
)

RELEASED_VOLATILES = replace(VOLATILES, show_unvalidated=False)


def add_detect_entries(
    screened_df: DataFrame, validated_only: bool = False
) -> DataFrame:
    """Add an `entry` column that is populated for detects to include in the report and null otherwise."""
    is_included = (
        F.col("detected") & is_validated() if validated_only else F.col("detected")
    )
    return screened_df.withColumn("entry", F.when(is_included, build_slot_entry()))


def group_entries_by_unit(samples_df: DataFrame) -> DataFrame:
    """Return one label row per sample and unit. Placeholder rows use a dash as their unit."""
    return split_units(samples_df).withColumn(
        "units", F.expr(f"IF(size(slots) = 0, '{NO_VALUE}', units)")
    )


def build_detects_label_rows(
    entries_df: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Build label rows from `add_detect_entries` output, with a placeholder per primary sample with no detects."""
    withheld_count = F.expr(
        "count_if(detect_flag = 'Y' AND entry IS NULL) AS withheld_detects"
    )
    samples_df = assign_slots(
        entries_df,
        [*SAMPLE_HEADER, *extra_keys],
        *detect_count_aggregates("entry IS NOT NULL"),
        withheld_count,
    )
    return group_entries_by_unit(placeholder_rows(samples_df, is_all_nondetect()))


def assign_detect_slots(
    screened_df: DataFrame, name_col: str = "chemical_name"
) -> DataFrame:
    """Assign each detect a slot for `long_table`, with a placeholder per primary sample with no detects."""
    entries_df = screened_df.withColumn(
        "entry",
        F.when(
            F.col("detected"), build_slot_entry(name_col, long_table_detail_columns())
        ),
    )
    slots_df = assign_slots_long(entries_df, SAMPLE_HEADER).filter(
        ~F.col("is_placeholder") | is_all_nondetect()
    )
    return slots_df.withColumn(
        "units", F.expr(f"IF(is_placeholder, '{NO_VALUE}', entry.result_unit)")
    )


def detects_labels(
    entries_df: DataFrame, tables: LabTables, spec: ReportSpec
) -> DataFrame:
    """Build the report rows without padding their cell arrays, so no row depends on another location."""
    aligned_df = add_location_widths(
        materialize(build_detects_label_rows(entries_df)),
        stages.load_coordinates(tables, spec),
    )
    return pivot_slots(format_headers(aligned_df, spec.method_group), DETECTS_STYLE)


def build_detects_report(
    tables: LabTables, spec: ReportSpec = VOLATILES, validated_only: bool = False
) -> LabelReport:
    """Compute the detects report once so it can be reused across output formats."""
    label_rows_df = materialize(
        build_detects_label_rows(
            add_detect_entries(
                stages.get_screened_results(tables, spec), validated_only
            )
        )
    )
    return LabelReport.lay_out(
        label_rows_df,
        stages.load_coordinates(tables, spec),
        DETECTS_STYLE,
        spec.method_group,
    )


def detects_report(
    spark: SparkSession,
    source: Source,
    spec: ReportSpec = VOLATILES,
    output_dir: str | None = None,
) -> DataFrame:
    """Return one wide row of detects per sample and unit, with names aligned and exceedances in bold.

    Primary samples with no detects show `No Detections`. If `output_dir` is set, also write the flat table there.
    """
    report = build_detects_report(open_tables(spark, source), spec)
    if output_dir is not None:
        write_label_table(report.flat(), f"{output_dir}/detects_labels")
    return report.cells()


def detects_flat_table(
    spark: SparkSession, source: Source, spec: ReportSpec = VOLATILES
) -> DataFrame:
    """Return the detects report with six numbered columns per slot, ready to join to a map layer."""
    return build_detects_report(open_tables(spark, source), spec).flat()


def detects_long_table(
    spark: SparkSession, source: Source, spec: ReportSpec = VOLATILES
) -> DataFrame:
    """Return the detects report in long format, with one row per filled slot or placeholder."""
    tables = open_tables(spark, source)
    slots_df = assign_detect_slots(stages.get_screened_results(tables, spec))
    return long_table(
        slots_df, stages.load_coordinates(tables, spec), DETECTS_STYLE, tables, spec
    )


def validated_detects_report(
    spark: SparkSession, source: Source, spec: ReportSpec = VOLATILES
) -> DataFrame:
    """Return the detects report for release: validated detects only, with a count of those withheld."""
    return build_detects_report(
        open_tables(spark, source), spec, validated_only=True
    ).cells("withheld_detects")


def _count_detects_by_sample(results_df: DataFrame) -> DataFrame:
    group_keys = [name for name in SAMPLE_HEADER if name != "sample_date"]
    return results_df.groupBy(*group_keys).agg(*detect_count_aggregates())


def detected_samples(
    spark: SparkSession, source: Source, spec: ReportSpec = VOLATILES
) -> DataFrame:
    """Return samples with at least one detected analyte in the method group."""
    detect_counts_df = _count_detects_by_sample(
        stages.get_selected_results(open_tables(spark, source), spec).filter("detected")
    )
    return detect_counts_df.select(
        "sample_id",
        "facility_id",
        "task_code",
        "sys_sample_code",
        "sys_loc_code",
        "detect_count",
    )


def clean_sample_status(
    spark: SparkSession, source: Source, spec: ReportSpec = RELEASED_VOLATILES
) -> DataFrame:
    """Return primary samples with no detects, with status text based on their validation state."""
    nondetect_samples_df = get_all_nondetect_samples(
        _count_detects_by_sample(
            stages.get_selected_results(open_tables(spark, source), spec)
        ),
        spec.show_unvalidated,
    )
    return nondetect_samples_df.select(
        "sample_id",
        "status",
        "facility_id",
        "task_code",
        "sys_sample_code",
        "sys_loc_code",
        "nondetect_count",
    )
