"""Test that final streaming output is independent of arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from sitelabels.sources import ranged
from sitelabels.sources.stored import PartitionedTable
from sitelabels.streaming import duckdb_sql, result_feed
from sitelabels.streaming.result_feed import (
    stream_exceedance_alerts,
    stream_label_table,
    stream_sample_status,
)
from sitelabels.streaming.revision_feed import (
    stream_latest_revisions,
    stream_revision_activity,
    stream_validation_lag,
)
from tests.support.awkward import build_edge_case_lab
from tests.support.compare import assert_same_rows, to_sorted_rows, run_sql
from tests.support.passes import track_batch_scans

NUM_DELIVERIES = 3


def run_reference_sql(job, source):
    return run_sql(getattr(duckdb_sql, f"{job.__name__.upper()}_SQL"), source)


@pytest.mark.parametrize(
    "job",
    [
        stream_exceedance_alerts,
        stream_sample_status,
        stream_label_table,
        stream_latest_revisions,
        stream_revision_activity,
        stream_validation_lag,
    ],
)
def test_out_of_order_deliveries_match_reference_after_restart(
    spark, tmp_path, output_dir, monkeypatch, job
):
    monkeypatch.setattr(ranged, "ROWS_PER_RANGE", 200)
    lab = build_edge_case_lab(tmp_path / "tables", seed=2)
    rows_by_table = {
        table: lab.rows[table] for table in ("results", "result_revisions")
    }
    for rows in rows_by_table.values():
        random.Random(3).shuffle(rows)

    def write_delivery(index: int) -> str:
        lab.rows.update(
            {
                table: rows[index::NUM_DELIVERIES]
                for table, rows in rows_by_table.items()
            }
        )
        return lab.write()

    job(spark, write_delivery(0), output_dir=output_dir)
    write_delivery(1)
    source = write_delivery(2)
    assert_same_rows(
        job(spark, source, output_dir=output_dir, files_per_batch=1),
        run_reference_sql(job, source),
    )


@pytest.mark.parametrize(
    "job", [stream_sample_status, stream_revision_activity, stream_validation_lag]
)
@pytest.mark.parametrize("committed", [False, True])
def test_output_is_exactly_once_after_failure_before_or_after_commit(
    spark, awkward_data, output_dir, monkeypatch, job, committed
):
    original_replace = PartitionedTable.replace

    def fail_on_final_commit(*args, **kwargs):
        is_final_commit = "batch_id" in kwargs
        if committed or not is_final_commit:
            original_replace(*args, **kwargs)
        if is_final_commit:
            raise OSError("stopped")

    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patcher.setattr(PartitionedTable, "replace", fail_on_final_commit)
        job(spark, awkward_data, output_dir=output_dir)
    assert_same_rows(
        job(spark, awkward_data, output_dir=output_dir),
        run_reference_sql(job, awkward_data),
    )


def test_label_stream_scans_each_micro_batch_once(spark, lab, output_dir, monkeypatch):
    scan_counts = track_batch_scans(monkeypatch, result_feed)
    sample_with_location = lab.sample("PLACED")
    sample_without_location = lab.sample("UNPLACED", location=None)
    for cas_rn, result_text in (("A", "1"), ("B", None)):
        lab.result(sample_without_location, cas_rn, result_text)
        lab.add("results", **lab.result(sample_with_location, cas_rn, "2"))
        labels_df = stream_label_table(spark, lab.write(), output_dir=output_dir)
    assert scan_counts == [1, 1]
    assert to_sorted_rows(labels_df, "sys_sample_code", "label_cells") == [
        ("PLACED", ["2", "2"]),
        ("UNPLACED", ["1", ""]),
    ]


def test_late_detect_relabels_location_and_rewrites_only_affected_partition(
    spark, lab, output_dir, monkeypatch
):
    monkeypatch.setattr(ranged, "ROWS_PER_RANGE", 10)
    clean_sample = lab.sample("CLEAN")
    lab.result(clean_sample, "A", "1", "N")
    for i in range(1, 30):
        lab.result(lab.sample(f"AT-{i}", f"MW-{i}"), "A", "2")
    stream_label_table(spark, lab.write(), output_dir=output_dir)
    lab.result(clean_sample, "Longer", "3")
    lab.result(clean_sample, "B", "4")
    source = lab.write()

    chem_cells = dict(
        to_sorted_rows(
            stream_label_table(spark, source, output_dir=output_dir),
            "sys_sample_code",
            "chem_cells",
        )
    )
    assert chem_cells["CLEAN"] == ["B        ", "Longer   "]
    assert (chem_cells["AT-1"], chem_cells["AT-2"]) == (["A        ", ""], ["A   ", ""])
    latest_archive_dir = max(
        Path(output_dir, "_replaced").glob("labels-*"),
        key=lambda path: path.stat().st_mtime,
    )
    assert (
        len(list(latest_archive_dir.glob("range_start=*")))
        == 1
        < len(list(Path(output_dir).glob("labels/range_*")))
    )
