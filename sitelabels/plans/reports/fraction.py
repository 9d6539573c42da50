"""The label report with one row per sample and fraction, plus its sample roster and long table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.concurrency import run_concurrently
from sitelabels.functions.labels import NO_VALUE, format_sample_dates
from sitelabels.functions.numbers import as_double
from sitelabels.keys import LOCATION_KEYS
from sitelabels.operators.layout import (
    LabelStyle,
    assign_slots,
    explode_slots,
    assign_slots_long,
    split_units,
    build_slot_entry,
    split_fractions,
)
from sitelabels.operators.nondetects import placeholder_rows
from sitelabels.operators.results import join_coordinates
from sitelabels.plans.core import stages
from sitelabels.plans.reports.report import SAMPLE_HEADER, LabelReport, with_task_ids
from sitelabels.sources.label_tables import write_label_table
from sitelabels.sources.stored import overwrite_table
from sitelabels.sources.tables import LabTables, Source, open_tables
from sitelabels.sources.workspace import materialize
from sitelabels.spec import FUELS, ReportSpec

FRACTION_STYLE = LabelStyle(
    header=(
        "facility_id",
        "sample_id",
        "task_code",
        "mth_grp_name",
        "sys_sample_code",
        "sys_loc_code",
        "sample_type",
        "sample_date",
        "total_or_dissolved",
        "x_coord",
        "y_coord",
        "units",
    ),
    order=(
        "facility_id",
        "sys_loc_code",
        "sample_day",
        "total_or_dissolved",
        "sample_type",
        "sample_id",
        "units",
    ),
)

FUELS_WITH_NONDETECTS = replace(FUELS, detects_only=False)

# Used as both the analyte name and code for placeholder rows in the long table.
PLACEHOLDER_ANALYTE = "no detections"

_ROSTER_COLUMNS = [
    "sample_id",
    "facility_id",
    "sys_sample_code",
    "sys_loc_code",
    "matrix_code",
    "sample_date",
    "start_depth",
]


def _add_result_entries(screened_df: DataFrame, detects_only: Column) -> DataFrame:
    is_included = F.col("detected") | (~detects_only & F.expr("detect_flag = 'N'"))
    detail_cols = [
        as_double("result_value"),
        as_double("action_level"),
        "reporting_qualifier",
        "interpreted_qualifiers",
    ]
    return screened_df.withColumn(
        "entry", F.when(is_included, build_slot_entry(carry=["fraction", *detail_cols]))
    )


def _join_roster_coordinates(
    df: DataFrame, coordinates_df: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    return df.join(
        coordinates_df.withColumn("on_roster", F.lit(True)),
        [*extra_keys, *LOCATION_KEYS],
        "left",
    )


def build_fraction_samples(
    screened_df: DataFrame,
    coordinates_df: DataFrame,
    detects_only: Column,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Group result entries into one row per sample. Samples with no entries are kept only if they have coordinates."""
    group_keys = [*SAMPLE_HEADER, "matrix_code", "start_depth", *extra_keys]
    joined_df = _join_roster_coordinates(
        assign_slots(_add_result_entries(screened_df, detects_only), group_keys),
        coordinates_df,
        extra_keys,
    )
    return placeholder_rows(
        joined_df, F.col("on_roster"), len(PLACEHOLDER_ANALYTE), len(NO_VALUE)
    )


def build_fraction_label_rows(samples_df: DataFrame) -> DataFrame:
    """Split each `build_fraction_samples` row, already joined to coordinates, into label rows by fraction and unit."""
    return split_units(split_fractions(samples_df))


def _build_long_table(
    slots_df: DataFrame, tables: LabTables, spec: ReportSpec
) -> DataFrame:
    return with_task_ids(slots_df, tables, spec).select(
        "sample_id",
        "entry.result_id",
        "facility_id",
        F.lit(spec.method_group).alias("mth_grp_name"),
        "task_code",
        "task_id",
        "sys_sample_code",
        "sys_loc_code",
        "sample_type_code",
        "start_depth",
        format_sample_dates("sample_date").alias("sample_date"),
        as_double("x_coord"),
        as_double("y_coord"),
        "slot",
        "entry.fraction",
        F.coalesce("entry.name", F.lit(PLACEHOLDER_ANALYTE)).alias("chemical_name"),
        F.coalesce("entry.cas_rn", F.lit(PLACEHOLDER_ANALYTE)).alias("cas_rn"),
        F.when(F.isnull("entry"), NO_VALUE)
        .otherwise(F.col("entry.label"))
        .alias("result_label"),
        "entry.result_value",
        "entry.result_unit",
        "entry.action_level",
        "entry.detected",
        F.expr("coalesce(entry.exceeds, false) AS exceeds"),
        "entry.reporting_qualifier",
        "entry.interpreted_qualifiers",
        "is_placeholder",
    )


@dataclass(frozen=True)
class FractionReport:
    """The report's roster, long table and labels, all derived from a single scan of the results."""

    tables: LabTables
    spec: ReportSpec
    samples: DataFrame

    def roster(self) -> DataFrame:
        """Return all samples with coordinates that were analysed for the method group."""
        return self.samples.filter("on_roster").select(
            *_ROSTER_COLUMNS, as_double("x_coord"), as_double("y_coord")
        )

    def long_table(self) -> DataFrame:
        """Return one row per included result, with its slot and unpadded label, and one per placeholder."""
        return _build_long_table(
            explode_slots(split_fractions(self.samples)), self.tables, self.spec
        )

    def labels(self) -> LabelReport:
        """Return the report in wide format."""
        return LabelReport.lay_out(
            build_fraction_label_rows(self.samples),
            None,
            FRACTION_STYLE,
            self.spec.method_group,
        )


def build_fraction_report(
    tables: LabTables, spec: ReportSpec = FUELS
) -> FractionReport:
    """Compute the fraction report once so its outputs share a single scan of the results."""
    screened_df = stages.get_screened_results(tables, spec.prefix_by_default())
    coordinates_df = stages.load_coordinates(tables, spec)
    return FractionReport(
        tables,
        spec,
        materialize(
            build_fraction_samples(
                screened_df, coordinates_df, F.lit(spec.detects_only)
            )
        ),
    )


def fraction_report(
    spark: SparkSession,
    source: Source,
    spec: ReportSpec = FUELS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return one wide row per sample, fraction and unit, with names and labels aligned per location.

    If `output_dir` is set, also write the roster, long table and flat table there.
    """
    report = build_fraction_report(open_tables(spark, source), spec)
    label_report = report.labels()
    if output_dir is not None:
        write_tasks = [
            lambda: overwrite_table(report.roster(), f"{output_dir}/sample_roster"),
            lambda: overwrite_table(
                report.long_table(), f"{output_dir}/fraction_long_table"
            ),
            lambda: write_label_table(
                label_report.flat(), f"{output_dir}/fraction_labels"
            ),
        ]
        run_concurrently(spark, write_tasks)
    return label_report.cells()


def fraction_report_with_nondetects(
    spark: SparkSession,
    source: Source,
    spec: ReportSpec = FUELS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the fraction report with non-detects included and formatted as `< limit`."""
    return fraction_report(spark, source, replace(spec, detects_only=False), output_dir)


def fraction_flat_table(
    spark: SparkSession, source: Source, spec: ReportSpec = FUELS_WITH_NONDETECTS
) -> DataFrame:
    """Return the fraction report with six numbered columns per slot, ready to join to a map layer."""
    return build_fraction_report(open_tables(spark, source), spec).labels().flat()


def fraction_long_table(
    spark: SparkSession, source: Source, spec: ReportSpec = FUELS
) -> DataFrame:
    """Return the fraction report in long format, with placeholders for samples that have no included results."""
    tables = open_tables(spark, source)
    entries_df = _add_result_entries(
        stages.get_screened_results(tables, spec.prefix_by_default()),
        F.lit(spec.detects_only),
    )
    slots_df = assign_slots_long(
        entries_df, [*SAMPLE_HEADER, "start_depth"], by_fraction=True
    )
    joined_df = _join_roster_coordinates(
        slots_df, stages.load_coordinates(tables, spec)
    )
    return _build_long_table(
        joined_df.filter("on_roster OR NOT is_placeholder"), tables, spec
    )


def sample_roster(
    spark: SparkSession, source: Source, spec: ReportSpec = FUELS
) -> DataFrame:
    """Return all samples with coordinates that were analysed for the method group, with or without detects."""
    tables = open_tables(spark, source)
    samples_df = (
        stages.get_selected_results(tables, spec.prefix_by_default())
        .select(*_ROSTER_COLUMNS)
        .distinct()
    )
    joined_df = join_coordinates(
        samples_df, stages.load_coordinates(tables, spec), "inner"
    )
    return joined_df.select(
        *_ROSTER_COLUMNS, as_double("x_coord"), as_double("y_coord")
    )
