"""Tests for batch processing of saved report requests."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest

from sitelabels import LabTables, ReportSpec
from sitelabels.concurrency import run_concurrently
from sitelabels.operators.layout import nest_slots
from sitelabels.plans.reports.depth import depth_report
from sitelabels.plans.reports.detects import detects_report
from sitelabels.plans.reports.fraction import fraction_report
from sitelabels.plans.reports.subfacility import subfacility_report
from sitelabels.plans.requests.batch import report_path, requested_reports
from sitelabels.sources import files
from tests.support.compare import (
    assert_same_rows,
    read_and_verify_table,
    to_sorted_rows,
)

SINGLE_REPORTS = {
    "DETECTS": (detects_report, "exact"),
    "SUBFACILITY": (subfacility_report, "exact"),
    "FRACTION": (fraction_report, "prefix"),
    "DEPTH": (depth_report, "prefix"),
}


def report_on_its_own(spark, source, request):
    job, reportable = SINGLE_REPORTS[request.report_kind]
    spec = ReportSpec(
        facility_id=request.facility_id,
        tasks=request.task_codes,
        method_group=request.grp_name,
        chemicals=request.chemical_names,
        coord_type=request.coord_type_code,
        units=request.units,
        level_set=request.action_level_code,
        reportable=reportable,
        fraction=request.t_or_d,
        detects_only=request.show_detects_only,
    )
    return job(spark, source, spec).toArrow()


def test_batch_reports_match_standalone_reports(spark, awkward_data, output_dir):
    outcomes = {
        row.request_id: row
        for row in requested_reports(spark, awkward_data, output_dir).collect()
    }
    requests = LabTables(spark, awkward_data).read("report_requests").collect()
    valid_requests = [
        request for request in requests if request.report_kind in SINGLE_REPORTS
    ]
    standalone_reports = run_concurrently(
        spark,
        [
            partial(report_on_its_own, spark, awkward_data, request)
            for request in valid_requests
        ],
    )
    for request, expected in zip(valid_requests, standalone_reports, strict=True):
        assert_same_rows(
            nest_slots(
                read_and_verify_table(
                    spark, report_path(output_dir, request.request_id)
                )
            ),
            expected,
        )
        rows = expected.to_pylist()
        assert outcomes.pop(request.request_id)[1:] == (
            "done",
            len(rows),
            sum(row["label_cells"][0] == "--" for row in rows),
            sum(cell != "" for row in rows for cell in row["detect_cells"]),
            sum(row["exceed_cells"].count("1") for row in rows),
            len(rows[0]["chem_cells"]) if rows else 1,
        )
    assert [outcome[1:] for outcome in outcomes.values()] == [
        ("rejected", None, None, None, None, None)
    ] * 2


def test_restart_skips_completed_requests(spark, lab, output_dir, monkeypatch):
    lab.result(lab.sample(), "A", "1")
    requests = [(1, "WATER"), (1, "FUELS"), (None, "WATER"), (1, None), (7, "WATER")]
    for request_id, (facility_id, method_group) in enumerate(requests, 1):
        lab.add(
            "report_requests",
            request_id=request_id,
            report_kind="detects",
            facility_id=facility_id,
            grp_name=method_group,
        )
    source = lab.write()

    original_move = files.move

    def fail_on_second_report(session, staging_path, target_path):
        if target_path == report_path(output_dir, 2):
            raise OSError("disk full")
        original_move(session, staging_path, target_path)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="disk full"):
        patched.setattr(files, "move", fail_on_second_report)
        requested_reports(spark, source, output_dir)
    assert not Path(report_path(output_dir, 2)).exists()
    first_report_files = set(Path(report_path(output_dir, 1)).iterdir())

    outcomes_df = requested_reports(spark, source, output_dir)
    assert to_sorted_rows(
        outcomes_df, "request_id", "status", "report_rows", "slot_count"
    ) == [
        (1, "done", 1, 1),
        (2, "done", 1, 1),
        (3, "rejected", None, None),
        (4, "rejected", None, None),
        (5, "done", 0, 1),
    ]
    assert set(Path(report_path(output_dir, 1)).iterdir()) == first_report_files
    assert [
        read_and_verify_table(spark, report_path(output_dir, request_id)).count()
        for request_id in (1, 2, 5)
    ] == [1, 1, 0]
