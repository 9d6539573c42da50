"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re
import subprocess
import sys
from dataclasses import replace

import pytest
from pyspark import cloudpickle

from sitelabels import LabTables
from sitelabels.jobs import discover_jobs
from sitelabels.operators.factorization import unmix
from sitelabels.operators.layout import CELL_COLUMNS
from sitelabels.plans.core import stages
from sitelabels.plans.core.results import result_labels, results_view, screened_results
from sitelabels.plans.loading.facility_store import (
    load_facility_store,
    open_facility_store,
)
from sitelabels.plans.loading.refresh import _diff_labels
from sitelabels.plans.reports.detects import (
    build_detects_label_rows,
    detects_long_table,
    add_detect_entries,
)
from sitelabels.plans.reports.fraction import fraction_long_table, sample_roster
from sitelabels.plans.reports.subfacility import subfacility_long_table
from sitelabels.sources import files, workspace
from sitelabels.spec import VOLATILES, WATER
from tests.support.compare import get_executed_plan, to_sorted_rows


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


def find_table_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


def test_result_labels_shuffles_results_once_without_python_udfs(spark, small_data):
    plan = get_executed_plan(result_labels(spark, small_data))
    assert sorted(re.findall(r"hashpartitioning\((\w+)#", plan)) == [
        "sample_id",
        "sample_id",
        "test_id",
        "test_id",
    ]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_detects_report_scans_results_once(spark, small_data):
    plan = get_executed_plan(
        build_detects_label_rows(
            add_detect_entries(
                stages.get_screened_results(LabTables(spark, small_data), VOLATILES)
            )
        )
    )
    assert len(find_table_scans(plan, "results")) == 1
    assert "Window" not in plan


def test_daily_series_partition_size_is_bounded(spark, lab, monkeypatch):
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 10, raising=False)
    for i in range(400):
        lab.result(lab.sample(location=f"MW-{i}"), "A", "1")
    daily_df = stages.get_daily_series(LabTables(spark, lab.write()), WATER)
    partition_sizes = [
        size
        for _, size in daily_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 400 and max(partition_sizes) <= 25


@pytest.mark.parametrize(
    "job",
    [
        "censored_lognormal_fit",
        "censored_means",
        "changes_since_last_visit",
        "exceedance_episodes",
        "exceedance_forecast",
        "release_control_charts",
        "running_annual_average",
    ],
)
def test_series_job_partition_count_scales_with_result_count(
    spark, lab, monkeypatch, job
):
    def raise_with_partition_count(df, keys):
        raise InterruptedError(f"in {df.rdd.getNumPartitions()} tasks")

    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 1, raising=False)
    monkeypatch.setattr(stages, "governing_values", raise_with_partition_count)
    for _ in range(400):
        lab.result(lab.sample(), "A", "1")
    with pytest.raises(InterruptedError, match="in 401 tasks"):
        discover_jobs()[job](spark, lab.write())


def test_results_to_tests_join_avoids_sort_and_bounds_partition_size(
    spark, lab, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 10)
    for _ in range(400):
        lab.result(lab.sample(), "A", "1")
    results_df = stages.get_comparable_results(LabTables(spark, lab.write()), WATER)
    partition_sizes = [
        size
        for _, size in results_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 400 and max(partition_sizes) <= 25
    assert "Sort [test_id" not in get_executed_plan(results_df)


@pytest.mark.parametrize("partitions", [2, 50])
def test_high_fanout_join_is_balanced_regardless_of_shuffle_partitions(
    spark, lab, configure, monkeypatch, partitions
):
    configure({"spark.sql.shuffle.partitions": str(partitions)})
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 50)
    for _ in range(200):
        base_result = lab.result(lab.sample(), "A", "1")
        for rerun in range(1, 10):
            lab.add(
                "results",
                **base_result | {"result_id": base_result["result_id"] + 1000 * rerun},
            )
    results_df = stages.get_comparable_results(LabTables(spark, lab.write()), WATER)
    partition_sizes = [
        size
        for _, size in results_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) <= 150


def test_result_based_partition_count_is_capped_at_bypass_merge_threshold(
    spark, lab, monkeypatch
):
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 1)
    base_result = lab.result(lab.sample(), "A", "1")
    for rerun in range(1, 300):
        lab.add(
            "results", **base_result | {"result_id": base_result["result_id"] + rerun}
        )
    plan = get_executed_plan(
        stages.get_comparable_results(LabTables(spark, lab.write()), WATER)
    )
    assert re.findall(r"hashpartitioning\(test_id.*, (\d+)\)", plan) == ["200", "200"]


@pytest.mark.parametrize(
    "job",
    [
        "changes_since_last_visit",
        "exceedance_episodes",
        "exceedance_forecast",
        "release_control_charts",
        "running_annual_average",
    ],
)
def test_series_sort_partition_count_scales_with_result_count(
    spark, lab, monkeypatch, job
):
    dataframe_cls = type(spark.range(0))
    plans = []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or original_checkpoint(df),
    )
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 1)
    lab.series("A", *["1", "3"] * 10)
    lab.level("A", "2")
    plans.append(get_executed_plan(discover_jobs()[job](spark, lab.write())))
    assert re.findall(
        r"hashpartitioning\(series_hash.*, (\d+)\)", "\n".join(plans)
    ) == ["21"]


def test_forecast_join_partitions_are_not_coalesced(spark, lab, configure, monkeypatch):
    configure({"spark.sql.shuffle.partitions": "150"})
    dataframe_cls = type(spark.range(0))
    plans = []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or original_checkpoint(df),
    )
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 1)
    for well in range(5):
        lab.series("A", *["1", "3"] * 10, location=f"MW-{well}")
    lab.level("A", "2")
    discover_jobs()["exceedance_forecast"](spark, lab.write())
    assert re.search(r"hashpartitioning\(test_id.*REPARTITION_BY_NUM", plans[0])


def test_large_forecast_does_not_broadcast_samples(spark, lab, configure, monkeypatch):
    dataframe_cls = type(spark.range(0))
    plans = []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or original_checkpoint(df),
    )
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 1)
    lab.level("A", "2")
    for year in range(2012, 2026):
        lab.result(lab.sample(date=f"{year}-06-01"), "A", str(year % 4))
    tables = LabTables(spark, lab.write())
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": str(
                files.get_size_in_bytes(spark, tables.path("samples"))
            )
        }
    )
    assert discover_jobs()["exceedance_forecast"](spark, tables).count() == 4
    assert re.findall(r"(\w+Join) \[sample_id", plans[0]) == ["SortMergeJoin"]


def test_facility_filter_is_pushed_down_to_all_large_scans(spark, small_data):
    plan = get_executed_plan(
        screened_results(spark, small_data, replace(WATER, facility_id=5100))
    )
    for table in ("results", "tests", "samples"):
        (scan,) = find_table_scans(plan, table)
        assert "EqualTo(facility_id,5100)" in scan


def test_task_filter_is_pushed_down_to_facility_store_scan(
    spark, small_data, output_dir
):
    load_facility_store(spark, small_data, output_dir, facility_id=5100)
    store = open_facility_store(spark, output_dir, small_data, facility_id=5100)
    plan = get_executed_plan(
        screened_results(spark, store, replace(WATER, tasks="wells-2021-q1"))
    )
    assert (
        "EqualTo(task_code,WELLS-2021-Q1)" in plan
        and "EqualTo(result_type_code,TRG)" in plan
    )


def test_results_view_shuffles_samples_by_location_once(spark, small_data):
    lines = get_executed_plan(results_view(spark, small_data)).splitlines()
    scan_ancestors, depth = [], 10**6
    for line in reversed(
        lines[: lines.index(*find_table_scans("\n".join(lines), "samples")) + 1]
    ):
        if (indent := len(line) - len(line.lstrip(" :+-"))) < depth:
            scan_ancestors, depth = [*scan_ancestors, line], indent
    assert (
        sum("Exchange" in line and "sys_loc_code" in line for line in scan_ancestors)
        == 1
    )


@pytest.mark.parametrize(
    "job", [detects_long_table, subfacility_long_table, fraction_long_table]
)
def test_long_table_assigns_slots_for_skewed_sample_without_collect_list(
    spark, lab, many_tasks, monkeypatch, job
):
    skewed_sample = lab.sample()
    dataframe_cls = type(spark.range(0))
    plans = []
    original_checkpoint = dataframe_cls.checkpoint
    result_ids = [
        lab.result(skewed_sample, "BA"[i % 2], "1", fraction="D")["result_id"]
        for i in range(3000)
    ]
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or original_checkpoint(df),
    )
    long_df = job(spark, lab.write())
    assert not any(
        "collect_list" in plan for plan in [*plans, get_executed_plan(long_df)]
    )
    assert to_sorted_rows(long_df, "slot", "result_id") == list(
        enumerate(result_ids[1::2] + result_ids[::2], 1)
    )


def test_diff_labels_does_not_shuffle_cell_columns(spark):
    def create_labels_df(*cells: list[str | None]):
        df = spark.createDataFrame(
            list(enumerate(cells)), "sample_id long, texts array<string>"
        )
        header_exprs = (
            "'ug/l' AS units",
            "1L AS facility_id",
            "'MW-1' AS sys_loc_code",
        )
        return df.selectExpr(
            "sample_id", *header_exprs, *(f"texts AS {name}" for name in CELL_COLUMNS)
        )

    old_df = create_labels_df(["a"], ["a", "b"], ["a", ""], [None])
    new_df = create_labels_df(["a", ""], ["ab"], ["", "a"], [], ["c"])
    changes_df = _diff_labels(old_df, new_df)
    assert "_cells" not in get_executed_plan(changes_df).partition("Exchange")[0]
    assert to_sorted_rows(changes_df, "sample_id", "change_kind") == [
        (1, "changed"),
        (2, "changed"),
        (4, "added"),
    ]


def test_unused_result_columns_are_pruned(spark, small_data):
    (scan,) = find_table_scans(
        get_executed_plan(sample_roster(spark, small_data)), "results"
    )
    columns = re.findall(r"(\w+):(?:bigint|string)", scan.partition("ReadSchema")[2])
    assert columns == [
        "facility_id",
        "test_id",
        "cas_rn",
        "reportable_result",
        "result_type_code",
    ]


def test_executor_code_unpickles_without_package_installed(tmp_path):
    unpickle_script = "import pickle, sys; sys.modules['sitelabels'] = None; pickle.load(sys.stdin.buffer)"
    pickled_func = cloudpickle.dumps(unmix)
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickled_func,
        cwd=tmp_path,
        check=True,
    )
