"""Subfacility label report for a single fraction, with subfacility and location names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.functions.labels import ALL_NONDETECT, truncate_text
from sitelabels.operators.layout import (
    LabelStyle,
    assign_slots,
    nest_slots,
    build_slot_entry,
    unpivot_slots,
)
from sitelabels.operators.nondetects import (
    detect_count_aggregates,
    is_all_nondetect,
    nondetect_statuses,
    placeholder_rows,
)
from sitelabels.operators.results import join_subfacility, join_location_details
from sitelabels.operators.selection import (
    join_display_names,
    filter_fraction,
    add_member_display_names,
)
from sitelabels.plans.core import stages
from sitelabels.plans.reports.detects import assign_detect_slots, group_entries_by_unit
from sitelabels.plans.reports.report import SAMPLE_HEADER, LabelReport, long_table
from sitelabels.sources.label_tables import publish_parquet_and_csv, write_label_table
from sitelabels.sources.tables import LabTables, Source, open_tables
from sitelabels.sources.workspace import new_temp_path, materialize
from sitelabels.spec import AROMATICS, ReportSpec

LOCATION_NAME_WIDTH = 30

SUBFACILITY_STYLE = LabelStyle(
    header=(
        "facility_id",
        "sample_id",
        "subfacility_name",
        "task_code",
        "mth_grp_name",
        "sys_sample_code",
        "sys_loc_code",
        "location_name",
        "sample_type",
        "sample_date",
        "x_coord",
        "y_coord",
        "units",
    ),
    order=(
        "facility_id",
        "subfacility_name",
        "task_code",
        "sys_loc_code",
        "sample_day",
        "sample_id",
        "units",
    ),
    placeholder_name=ALL_NONDETECT,
    pad_placeholder=True,
)


def build_subfacility_label_rows(
    results_df: DataFrame, show_unvalidated: bool = True, scope: Sequence[str] = ()
) -> DataFrame:
    """Build label rows from one fraction's screened results, which must include `display_name`.

    A placeholder's status text is never displayed, but it still counts toward its location's label width.
    """
    entries = results_df.withColumn(
        "entry", F.when(F.col("detected"), build_slot_entry("display_name"))
    )
    samples = assign_slots(
        entries, [*SAMPLE_HEADER, *scope], *detect_count_aggregates()
    )
    status_width = F.array_max(
        F.transform(
            nondetect_statuses(show_unvalidated)["status"], lambda text: F.length(text)
        )
    )
    return group_entries_by_unit(
        placeholder_rows(samples, is_all_nondetect(), len(ALL_NONDETECT), status_width)
    )


def add_subfacility_location_names(
    location_details: DataFrame, tables: LabTables
) -> DataFrame:
    """Add the report's `location_name` and `subfacility_name` columns to the output of `join_location_details`."""
    locations = join_subfacility(location_details, tables.lookup("subfacilities"))
    return locations.withColumn(
        "location_name", truncate_text("loc_name", LOCATION_NAME_WIDTH)
    ).drop("loc_name")


def _load_location_details(tables: LabTables, spec: ReportSpec) -> DataFrame:
    tables = tables.for_facility(spec.facility_id)
    return add_subfacility_location_names(
        join_location_details(
            stages.load_coordinates(tables, spec), tables.read("locations")
        ),
        tables,
    )


def _get_results_with_display_names(tables: LabTables, spec: ReportSpec) -> DataFrame:
    tables = tables.for_facility(spec.facility_id)
    display_names = add_member_display_names(
        stages.load_group_members(tables, spec), tables.lookup("analytes")
    ).distinct()
    fraction_results = filter_fraction(
        stages.get_screened_results(tables, spec), F.lit(spec.fraction)
    )
    return join_display_names(
        fraction_results, tables.broadcast_if_small(display_names, "method_groups")
    )


def build_subfacility_report(
    tables: LabTables, spec: ReportSpec = AROMATICS
) -> LabelReport:
    """Build the subfacility report without writing the output table."""
    label_rows = materialize(
        build_subfacility_label_rows(
            _get_results_with_display_names(tables, spec), spec.show_unvalidated
        )
    )
    return LabelReport.lay_out(
        label_rows,
        _load_location_details(tables, spec),
        SUBFACILITY_STYLE,
        spec.method_group,
    )


def subfacility_report(
    spark: SparkSession,
    source: Source,
    spec: ReportSpec = AROMATICS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the label table for one fraction's detects for downstream consumers, then read it back and return it.

    Analytes use their method group's display names, and a primary sample with no detects is labeled `All ND`.
    Rerunning with the same `output_dir` overwrites the table. When its files are read in filename order, rows are
    sorted by subfacility, task, location and date.
    """
    path = f"{output_dir or new_temp_path(spark, 'report')}/subfacility_labels"
    return nest_slots(
        write_label_table(subfacility_flat_table(spark, source, spec), path)
    )


def subfacility_flat_table(
    spark: SparkSession, source: Source, spec: ReportSpec = AROMATICS
) -> DataFrame:
    """Return the subfacility report with six numbered columns per slot, sorted and ready to join to a map layer."""
    return build_subfacility_report(open_tables(spark, source), spec).flat()


def publish_label_table(
    spark: SparkSession,
    source: Source,
    spec: ReportSpec = AROMATICS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the flat subfacility report as Parquet and CSV, for mapping software to read without this library.

    Writes to `label_table/parquet` and `label_table/csv` under `output_dir`. Republishing overwrites both, leaving
    no stale rows or columns. Returns the CSV contents, unpivoted to one row per label and slot.
    """
    path = f"{output_dir or new_temp_path(spark, 'publication')}/label_table"
    cells = unpivot_slots(
        nest_slots(
            publish_parquet_and_csv(subfacility_flat_table(spark, source, spec), path)
        )
    )
    key_columns = ["sample_id", "units", "slot"]
    return cells.select(*key_columns, *cells.drop(*key_columns).columns)


def subfacility_long_table(
    spark: SparkSession, source: Source, spec: ReportSpec = AROMATICS
) -> DataFrame:
    """Return the subfacility report in long format, with the result and display name assigned to each slot."""
    tables = open_tables(spark, source)
    slots = assign_detect_slots(
        _get_results_with_display_names(tables, spec), "display_name"
    )
    return long_table(
        slots, _load_location_details(tables, spec), SUBFACILITY_STYLE, tables, spec
    )
