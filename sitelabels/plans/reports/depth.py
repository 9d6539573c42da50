"""Labels by depth interval, for soil vapor probes and borings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.functions.labels import format_sample_dates, label_depth_intervals
from sitelabels.keys import LOCATION_KEYS
from sitelabels.operators.hot_groups import add_row_numbers
from sitelabels.operators.layout import (
    LabelStyle,
    assign_depth_slots,
    explode_slots,
    build_slot_entry,
)
from sitelabels.operators.selection import filter_sample_types
from sitelabels.plans.core import stages
from sitelabels.plans.reports.report import (
    LabelReport,
    long_table,
    long_table_detail_columns,
)
from sitelabels.sources.label_tables import write_label_table
from sitelabels.sources.tables import LabTables, Source, open_tables
from sitelabels.sources.workspace import materialize
from sitelabels.spec import VAPORS, ReportSpec

DEPTH_STYLE = LabelStyle(
    header=(
        "facility_id",
        "task_code",
        "mth_grp_name",
        "sys_loc_code",
        "sample_type",
        "sample_date",
        "x_coord",
        "y_coord",
        "units",
        "sample_depth",
    ),
    order=(
        "facility_id",
        "sys_loc_code",
        "sample_day",
        "task_code",
        "sample_type",
        "sample_depth",
        "units",
    ),
)


def build_depth_label_rows(
    screened: DataFrame,
    extra_keys: Sequence[str] = (),
    carry: Sequence[Column | str] = (),
) -> DataFrame:
    """Build one label row per location, task, sample type, day, unit and depth interval."""
    entries = screened.withColumns(
        {
            "entry": build_slot_entry(carry=carry),
            "units": F.col("result_unit"),
            "sample_date": F.expr("CAST(sample_date AS DATE)"),
            "sample_depth": label_depth_intervals("start_depth", "end_depth"),
        }
    )
    probe_keys = [*extra_keys, *LOCATION_KEYS, "sample_type_code"]
    row_keys = ["sample_date", *probe_keys, "task_code", "units", "sample_depth"]
    return assign_depth_slots(entries, row_keys, slot_keys=[*probe_keys, "start_depth"])


def build_depth_report(tables: LabTables, spec: ReportSpec = VAPORS) -> LabelReport:
    """Build and materialize the depth report so it can be reused across output formats."""
    label_rows = materialize(
        build_depth_label_rows(
            stages.get_screened_results(tables, spec.prefix_by_default())
        )
    )
    return LabelReport.lay_out(
        label_rows,
        stages.load_coordinates(tables, spec),
        DEPTH_STYLE,
        spec.method_group,
    )


def depth_report(
    spark: SparkSession,
    source: Source,
    spec: ReportSpec = VAPORS,
    output_dir: str | None = None,
) -> DataFrame:
    """Report detects and non-detects per location, date and depth interval.

    Each analyte keeps the same slot across dates. If `output_dir` is set, the flat table is also written there.
    """
    report = build_depth_report(open_tables(spark, source), spec)
    if output_dir is not None:
        write_label_table(report.flat(), f"{output_dir}/depth_labels")
    return report.cells()


def depth_flat_table(
    spark: SparkSession, source: Source, spec: ReportSpec = VAPORS
) -> DataFrame:
    """Return the depth report in wide format, with six numbered columns per slot, for joining to a map layer."""
    return build_depth_report(open_tables(spark, source), spec).flat()


def depth_long_table(
    spark: SparkSession, source: Source, spec: ReportSpec = VAPORS
) -> DataFrame:
    """Return the depth report in long format, with the result selected for each slot of each label row."""
    tables = open_tables(spark, source)
    label_rows = build_depth_label_rows(
        stages.get_screened_results(tables, spec.prefix_by_default()),
        carry=long_table_detail_columns(),
    )
    return long_table(
        explode_slots(label_rows),
        stages.load_coordinates(tables, spec),
        DEPTH_STYLE,
        tables,
        spec,
    )


def depth_interval_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Number and label each location's sampled depth intervals, shallowest first, for boring logs and cross sections."""
    samples = filter_sample_types(open_tables(spark, source).read("samples"))
    interval_keys = ["depth_unit", "start_depth", "end_depth"]
    intervals = (
        samples.filter(
            "sys_loc_code IS NOT NULL AND coalesce(start_depth, end_depth) IS NOT NULL"
        )
        .groupBy(*LOCATION_KEYS, *interval_keys)
        .agg(
            F.count("*").alias("sample_count"),
            F.max("sample_date").alias("last_sampled"),
        )
    )
    return add_row_numbers(intervals, LOCATION_KEYS, interval_keys).select(
        *LOCATION_KEYS,
        F.col("row_no").cast("int").alias("interval_no"),
        *interval_keys,
        label_depth_intervals("start_depth", "end_depth", "depth_unit").alias(
            "depth_label"
        ),
        "sample_count",
        format_sample_dates("last_sampled").alias("last_sampled"),
    )
