"""Incremental refresh of the stored map labels from new results and revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelabels.operators.layout import CELL_COLUMNS
from sitelabels.plans.loading.revisions import read_version_stream
from sitelabels.plans.reports.stored import LabelStore
from sitelabels.sources.stored import PartitionedTable
from sitelabels.sources.tables import Source, open_tables
from sitelabels.sources.workspace import new_temp_path, stage
from sitelabels.spec import VOLATILES, ReportSpec
from sitelabels.streaming.sinks import fold_stream


def refresh_label_table(
    spark: SparkSession,
    source: Source,
    spec: ReportSpec = VOLATILES,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply new results and revisions to the stored detects report, and return the labels to redraw.

    Only files added since the last refresh are read, and only the affected locations are recomputed. If no stored
    table exists, it is first initialised from the unrevised results. The redraw list is written before the labels
    are updated, so it survives an interrupted run; a refresh that finds no new files returns that list again.
    """
    output_dir = output_dir or new_temp_path(spark, "labels")
    tables = open_tables(spark, source)
    label_store = LabelStore(tables, output_dir, spec)
    redraw_table = PartitionedTable(
        spark, f"{output_dir}/labels_to_redraw", "refresh_no"
    )

    def process_batch(batch: DataFrame, refresh_no: int) -> None:
        def write_changes(old_labels: DataFrame, new_labels: DataFrame) -> None:
            # When an interrupted refresh is retried, the labels may already be updated, so keep the original list.
            if redraw_table.notes().get("refresh_no") != refresh_no:
                changes = _diff_labels(old_labels, new_labels).selectExpr(
                    "*", f"bigint({refresh_no}) AS refresh_no"
                )
                redraw_table.replace(changes, [refresh_no], refresh_no=refresh_no)

        # Stage the revisions: filters are not pushed down through a micro-batch, so each use rescans all its files.
        revisions = stage(batch.filter("revision_id IS NOT NULL"), "revisions")
        if not label_store.labels.exists():
            label_store.absorb(
                batch.filter("revision_id IS NULL"), revisions=revisions.limit(0)
            )
            batch = revisions
        label_store.absorb(batch, write_changes, revisions)
        completed_refreshes.append(refresh_no)

    completed_refreshes: list[int] = []
    fold_stream(
        read_version_stream(tables),
        output_dir,
        redraw_table,
        process_batch,
        progress="refresh_progress",
    )
    return redraw_table.read(
        completed_refreshes or [redraw_table.notes()["refresh_no"]]
    ).drop("refresh_no")


def _diff_labels(old_labels: DataFrame, new_labels: DataFrame) -> DataFrame:
    """Return one row per added, removed or changed label. Missing trailing cells are treated as empty."""
    # Wrap the join key in a struct so that null units and locations compare as equal.
    join_key = "struct(sample_id, units, facility_id, sys_loc_code) AS identity"
    # Hash the non-empty cells and their positions so that only the digest is shuffled.
    non_empty_template = "filter(transform({0}, (cell, slot) -> named_struct('c', cell, 's', slot)), one -> one.c != '') AS {0}"
    digest = f"unhex(sha2(to_json(struct({', '.join(map(non_empty_template.format, CELL_COLUMNS))})), 256))"
    result_count = "array_size(array_remove(detect_cells, ''))"
    old_labels = old_labels.selectExpr(
        "sample_id", join_key, f"{digest} AS old", f"{result_count} AS old_results"
    )
    new_labels = new_labels.selectExpr(
        "sample_id", join_key, f"{digest} AS new", f"{result_count} AS new_results"
    )
    joined = old_labels.join(new_labels, ["sample_id", "identity"], "full")
    return joined.filter("NOT old <=> new").selectExpr(
        "identity.*",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
        "old_results",
        "new_results",
    )
