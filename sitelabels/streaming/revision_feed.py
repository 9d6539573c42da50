"""Streaming jobs for the revision feed, which has at-least-once delivery and no ordering guarantee."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.operators.revisions import latest_versions, get_revised_versions
from sitelabels.operators.selection import filter_validated, is_validated
from sitelabels.sources.ranged import RangePartitionedTable
from sitelabels.sources.stored import PartitionedTable
from sitelabels.sources.tables import LabTables, Source, normalize_codes, open_tables
from sitelabels.sources.workspace import new_temp_path
from sitelabels.streaming.ledger import DeduplicationLedger
from sitelabels.streaming.sinks import fold_stream, merge_stream

LATE_AFTER_DAYS = 7
VALIDATION_WINDOW_DAYS = 90

_WEEKLY_COUNT_COLUMNS = (
    "revision_count",
    "delete_count",
    "validated_count",
    "late_count",
)


def _open_revision_ledger(tables: LabTables, output_dir: str) -> DeduplicationLedger:
    return DeduplicationLedger(tables.spark, f"{output_dir}/ledger", "revision_id")


def stream_latest_revisions(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compact the feed to the latest version of each revised result. Deleted results are kept as tombstones."""
    output_dir = output_dir or new_temp_path(spark, "latest-revisions")
    tables = open_tables(spark, source)
    metadata_cols = ["result_id", "revision_id", "facility_id", "is_deleted"]
    value_cols = ["result_text", "result_unit", "detect_flag", "validated_yn"]
    versions_df = get_revised_versions(
        tables.stream("result_revisions", files_per_batch)
    )
    versions_df = versions_df.selectExpr(
        *metadata_cols, *value_cols, "changed_at", "1 AS revision_count"
    )
    table = RangePartitionedTable(spark, f"{output_dir}/latest_revisions", "result_id")
    keep_latest = partial(latest_versions, summed=["revision_count"])
    latest_df = merge_stream(
        versions_df,
        output_dir,
        table,
        keep_latest,
        _open_revision_ledger(tables, output_dir),
    )
    return latest_df.selectExpr(
        *metadata_cols, *value_cols, "changed_at AS revised_at", "revision_count"
    )


def _aggregate_weekly_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("facility_id", "week_start").agg(
        *(F.sum(name).alias(name) for name in _WEEKLY_COUNT_COLUMNS)
    )


def stream_revision_activity(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count revisions, deletions, validations and late-arriving revisions per facility and week."""
    output_dir = output_dir or new_temp_path(spark, "revision-activity")
    tables = open_tables(spark, source)
    counts = normalize_codes(
        tables.stream("result_revisions", files_per_batch), "result_revisions"
    ).selectExpr(
        "revision_id",
        "facility_id",
        "trunc(CAST(revised_at AS DATE), 'WEEK') AS week_start",
        "1 AS revision_count",
        "int(change_type = 'DELETE') AS delete_count",
        "int(change_type != 'DELETE' AND validated_yn <=> 'Y') AS validated_count",
        f"int(received_at > revised_at + INTERVAL {LATE_AFTER_DAYS} DAYS) AS late_count",
    )
    table = RangePartitionedTable(
        spark, f"{output_dir}/weekly_counts", "unix_date(week_start)"
    )
    return merge_stream(
        counts,
        output_dir,
        table,
        _aggregate_weekly_totals,
        _open_revision_ledger(tables, output_dir),
    )


def _find_new_matches(ledger_df: DataFrame) -> DataFrame:
    """Join pending results to their validations, keeping pairs where at least one side is new in this batch."""
    pending_df = ledger_df.filter("revision_id IS NULL").selectExpr(
        "result_id",
        "facility_id",
        "loaded_at",
        "struct(detect_flag, result_text, is_new) AS original",
    )
    return (
        ledger_df.filter("revision_id IS NOT NULL")
        .drop("loaded_at")
        .join(pending_df, ["result_id", "facility_id"])
        .filter("is_new OR original.is_new")
        .filter(
            f"revised_at BETWEEN loaded_at AND loaded_at + INTERVAL {VALIDATION_WINDOW_DAYS} DAYS"
        )
        .selectExpr(
            "revision_id",
            "result_id",
            "facility_id",
            "datediff(revised_at, loaded_at) AS lag_days",
            "NOT detect_flag <=> original.detect_flag AS flag_changed",
            "NOT result_text <=> original.result_text AS text_changed",
        )
    )


def stream_validation_lag(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join unvalidated results to their validations, regardless of arrival order, to measure turnaround time.

    Both feeds are merged into one ledger, where a result and its validations share a range partition.
    """
    output_dir = output_dir or new_temp_path(spark, "validation-lag")
    tables = open_tables(spark, source)
    common_cols = ["result_id", "facility_id", "detect_flag", "result_text"]
    results_df = normalize_codes(tables.stream("results", files_per_batch), "results")
    revisions_df = normalize_codes(
        tables.stream("result_revisions", files_per_batch), "result_revisions"
    )
    pending_df = results_df.filter(~is_validated()).select(*common_cols, "loaded_at")
    validations_df = filter_validated(
        revisions_df.filter("change_type = 'PUT'")
    ).select(*common_cols, "revision_id", "revised_at")

    ledger = DeduplicationLedger(spark, f"{output_dir}/ledger", "result_id")
    table = PartitionedTable(spark, f"{output_dir}/validation_lag", "batch")

    def append_matches(batch_df: DataFrame, batch_id: int) -> None:
        matches_df = _find_new_matches(ledger.admit(batch_df, batch_id)).withColumn(
            "batch", F.lit(batch_id).cast("long")
        )
        table.replace(matches_df, [batch_id], batch_id=batch_id)

    fold_stream(
        pending_df.unionByName(validations_df, allowMissingColumns=True),
        output_dir,
        table,
        append_matches,
    )
    return table.read().drop("batch")
