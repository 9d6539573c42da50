"""Incremental merging of result revisions, version history and point-in-time reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.operators.hot_groups import add_row_numbers
from sitelabels.operators.revisions import (
    apply_revisions,
    get_original_versions,
    get_revised_versions,
)
from sitelabels.plans.loading.revised_results import RevisedResultsStore
from sitelabels.plans.reports.detects import build_detects_report
from sitelabels.sources.stored import overwrite_table
from sitelabels.sources.tables import LabTables, Source, open_tables
from sitelabels.sources.workspace import new_temp_path
from sitelabels.spec import VOLATILES, ReportSpec
from sitelabels.streaming.sinks import fold_stream


def read_version_stream(
    tables: LabTables, files_per_batch: int | None = None
) -> DataFrame:
    """Read incoming result and revision files as a single stream of result versions."""
    originals = get_original_versions(tables.stream("results", files_per_batch))
    return originals.unionByName(
        get_revised_versions(tables.stream("result_revisions", files_per_batch))
    )


def merge_result_revisions(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert new results and revisions into the stored results table, and return that table.

    Each micro-batch rewrites only the affected ID ranges. An interrupted run leaves the previous table
    readable, and the next run with the same `output_dir` resumes with the unprocessed files.
    """
    output_dir = output_dir or new_temp_path(spark, "merged-results")
    tables = open_tables(spark, source)
    store = RevisedResultsStore(spark, output_dir)
    versions = read_version_stream(tables, files_per_batch)
    fold_stream(
        versions,
        output_dir,
        store.current,
        lambda batch, batch_id: store.merge(batch, batch_id=batch_id),
    )
    return store.current.read()


def result_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write each revised result's versions and validity intervals (SCD Type 2), for auditing earlier maps."""
    tables = open_tables(spark, source)
    tracked_cols = [
        "is_deleted",
        "result_text",
        "result_unit",
        "detect_flag",
        "validated_yn",
    ]
    revisions = get_revised_versions(tables.raw("result_revisions"))
    revised_ids = revisions.select("result_id").distinct()
    originals = get_original_versions(tables.raw("results")).join(
        revised_ids, "result_id", "left_semi"
    )
    versions = originals.unionByName(revisions).selectExpr(
        "result_id",
        "revision_id IS NOT NULL AS is_revision",
        "changed_at AS valid_from",
        "revision_id",
        *tracked_cols,
    )
    numbered = add_row_numbers(
        versions.distinct(), ["result_id"], ["is_revision", "valid_from", "revision_id"]
    )
    next_versions = numbered.selectExpr(
        "result_id", "row_no - 1 AS row_no", "valid_from AS valid_to"
    )
    history = numbered.join(next_versions, ["result_id", "row_no"], "left").selectExpr(
        "result_id",
        "int(row_no) AS version_no",
        "revision_id",
        "valid_from",
        "valid_to",
        *tracked_cols,
    )
    return overwrite_table(
        history, f"{output_dir or new_temp_path(spark, 'history')}/result_history"
    )


def detects_report_as_of(
    spark: SparkSession,
    source: Source,
    spec: ReportSpec = VOLATILES,
    day: date = date(2023, 12, 31),
) -> DataFrame:
    """Build a point-in-time detects report from the results and revisions received by the end of `day`."""
    tables = open_tables(spark, source)
    results = tables.raw("results").filter(F.col("loaded_at").cast("date") <= day)
    revisions = tables.raw("result_revisions").filter(
        F.col("received_at").cast("date") <= day
    )
    return build_detects_report(
        tables.substitute(results=apply_revisions(results, revisions)), spec
    ).cells()
