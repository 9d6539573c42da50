"""Streaming jobs that screen results as they arrive. All other tables are read as static data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.functions.numbers import as_double
from sitelabels.operators.labels import format_result_labels
from sitelabels.operators.revisions import get_original_versions
from sitelabels.operators.screening import filter_exceedances
from sitelabels.plans.core import stages
from sitelabels.plans.reports.stored import LabelStore
from sitelabels.sources.ranged import RangePartitionedTable
from sitelabels.sources.tables import LabTables, Source, open_tables
from sitelabels.sources.workspace import new_temp_path
from sitelabels.spec import VOLATILES, WATER, ReportSpec
from sitelabels.streaming.sinks import append_stream, fold_stream, merge_stream

_SAMPLE_COUNTS = (
    "result_count",
    "detect_count",
    "exceed_count",
    "pending_count",
    "nondetect_count",
)


def _build_screened_stream(
    tables: LabTables, spec: ReportSpec, files_per_batch: int | None
) -> DataFrame:
    return stages.get_screened_results(
        tables.substitute(results=tables.stream("results", files_per_batch)), spec
    )


def stream_exceedance_alerts(
    spark: SparkSession,
    source: Source,
    spec: ReportSpec = WATER,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append exactly one alert for each exceedance, regardless of how late the result arrives."""
    exceedances_df = filter_exceedances(
        _build_screened_stream(open_tables(spark, source), spec, files_per_batch)
    )
    alerts_df = format_result_labels(exceedances_df).select(
        "result_id",
        "facility_id",
        "sys_loc_code",
        "sys_sample_code",
        "chemical_name",
        "result_label",
        "result_unit",
        as_double("action_level"),
        "loaded_at",
        F.datediff("loaded_at", "sample_date").alias("delay_days"),
    )
    return append_stream(
        alerts_df, output_dir or new_temp_path(spark, "alerts"), "alerts"
    )


def _aggregate_sample_status(counts: DataFrame) -> DataFrame:
    totals_df = counts.groupBy("sample_id", "facility_id").agg(
        *(F.sum(name).alias(name) for name in _SAMPLE_COUNTS),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
    status_expr = """CASE WHEN exceed_count > 0 THEN 'exceeding'
                     WHEN detect_count > 0 THEN 'detected'
                     WHEN nondetect_count > 0 THEN 'clean'
                     ELSE 'unknown' END AS status"""
    return totals_df.selectExpr(
        "sample_id", "facility_id", status_expr, *_SAMPLE_COUNTS, "last_loaded_at"
    )


def stream_sample_status(
    spark: SparkSession,
    source: Source,
    spec: ReportSpec = WATER,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each sample's status, which moves from clean to detected to exceeding as results arrive.

    Running counts are persisted in the output table, so executors do not need to hold state for every sample.
    """
    output_dir = output_dir or new_temp_path(spark, "sample-status")
    tables = open_tables(spark, source)
    counts = _build_screened_stream(tables, spec, files_per_batch).selectExpr(
        "sample_id",
        "facility_id",
        "1 AS result_count",
        "int(detected) AS detect_count",
        "int(exceeds) AS exceed_count",
        "int(NOT validated_yn <=> 'Y') AS pending_count",
        "int(detect_flag <=> 'N') AS nondetect_count",
        "loaded_at AS last_loaded_at",
    )
    table = RangePartitionedTable(
        spark, f"{output_dir}/sample_status", "sample_id", repr(spec)
    )
    return merge_stream(counts, output_dir, table, _aggregate_sample_status).drop(
        "nondetect_count"
    )


def stream_label_table(
    spark: SparkSession,
    source: Source,
    spec: ReportSpec = VOLATILES,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the stored detects report, recomputing the layout only for locations in each batch.

    A late detect removes its sample's placeholder, renumbers its slots and may widen the whole location's layout.
    Processed input files are never reread. `refresh_label_table` applies revisions to the same table.
    """
    output_dir = output_dir or new_temp_path(spark, "labels")
    tables = open_tables(spark, source)
    store = LabelStore(tables, output_dir, spec)
    results_df = get_original_versions(tables.stream("results", files_per_batch))
    # This feed has no revisions. Pass an empty DataFrame so Spark does not rescan each batch to find that out.
    fold_stream(
        results_df,
        output_dir,
        store.labels,
        lambda df, _: store.absorb(df, revisions=df.limit(0)),
    )
    return store.read()
