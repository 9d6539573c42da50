"""Tests for loading data deliveries and applying result revisions."""

from __future__ import annotations

import itertools
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sitelabels import LabTables
from sitelabels.operators.revisions import get_original_versions, get_revised_versions
from sitelabels.plans.loading import refresh
from sitelabels.plans.loading.duckdb_sql import MERGE_RESULT_REVISIONS_SQL
from sitelabels.plans.loading.facility_store import (
    load_facility_store,
    open_facility_store,
)
from sitelabels.plans.loading.intake import (
    PASSED,
    QUARANTINED,
    load_revision_files,
    validate_results,
)
from sitelabels.plans.loading.refresh import refresh_label_table
from sitelabels.plans.loading.revised_results import RevisedResultsStore
from sitelabels.plans.loading.revisions import (
    detects_report_as_of,
    merge_result_revisions,
)
from sitelabels.plans.reports.detects import detects_report
from sitelabels.plans.reports.duckdb_sql import detects_table_sql
from sitelabels.plans.reports.stored import LabelStore
from sitelabels.sources import ranged, workspace
from sitelabels.sources.revision_files import write_revision_files
from sitelabels.sources.schemas import SchemaError
from sitelabels.spec import VOLATILES
from sitelabels.streaming.result_feed import stream_label_table
from tests.support.compare import (
    assert_same_rows,
    read_and_verify_table,
    to_sorted_rows,
    run_sql,
)
from tests.support.lab import Lab
from tests.support.passes import track_batch_scans


def test_single_facility_report_reads_only_its_partition(
    spark, awkward_data, output_dir
):
    load_facility_store(spark, awkward_data, output_dir)
    facility_tables = open_facility_store(
        spark, output_dir, awkward_data, facility_id=2
    )
    assert all(
        "facility_id=2/" in path for path in facility_tables.raw("results").inputFiles()
    )
    expected = run_sql(detects_table_sql(keep="facility_id = 2"), awkward_data)
    assert_same_rows(detects_report(spark, facility_tables), expected)


def test_reloading_facility_overwrites_only_its_partition(
    spark, lab, tmp_path, output_dir
):
    for facility in (1, 2):
        lab.result(lab.sample("old ", facility=facility), "A", "1")
    load_facility_store(spark, lab.write(), output_dir)
    updated_lab = Lab(tmp_path / "later")
    for facility in (1, 2):
        updated_lab.sample("new", facility=facility)

    assert to_sorted_rows(
        load_facility_store(spark, updated_lab.write(), output_dir, facility_id=2)
    ) == [("samples", 2, 1, 1)]
    store = open_facility_store(spark, output_dir, lab.folder)
    assert to_sorted_rows(store.raw("samples"), "facility_id", "sys_sample_code") == [
        (1, "OLD"),
        (2, "NEW"),
    ]
    assert to_sorted_rows(store.raw("results"), "facility_id") == [(1,)]

    load_facility_store(spark, lab.folder, output_dir)
    reloaded_df = read_and_verify_table(spark, f"{output_dir}/samples")
    assert to_sorted_rows(reloaded_df, "facility_id", "sys_sample_code") == [
        (1, "OLD"),
        (2, "OLD"),
    ]


def test_renamed_column_in_later_delivery_raises_schema_error(spark, lab):
    lab.level("A", "1")
    source = lab.write()
    levels = pq.read_table(Path(source, "action_levels.parquet"))
    pq.write_table(
        levels.rename_columns({"unit": "uom"}),
        Path(source, "action_levels.parquet", "delivery-1.parquet"),
    )
    with pytest.raises(SchemaError, match="action_levels.*unit is missing"):
        detects_report(spark, source)


def test_schema_mismatch_fails_before_any_write(spark, lab, output_dir):
    source = lab.write()
    invalid_table = pa.table({"test_id": ["7"], "facility_id": [1]})
    pq.write_table(invalid_table, Path(source, "tests.parquet", "delivery-0.parquet"))
    with pytest.raises(
        SchemaError, match="tests.*test_id is string, not bigint; sample_id is missing"
    ):
        load_facility_store(spark, source, output_dir)
    assert not Path(output_dir).exists()


def test_revision_files_round_trip_special_characters(spark, lab, tmp_path, output_dir):
    # Generate every short combination of the characters that CSV readers tend to corrupt.
    tokens = ["", " ", '"', ",", "\\", "\n", "\r", "\t", "#", "é𝛼", "\x00", "\ufeff"]
    texts = sorted(
        {"".join(combo) for combo in itertools.product(tokens, repeat=3)}
    ) + [None, "0.90", "\\N", "null"]
    result = lab.result(lab.sample(), "A", "1")
    for text in texts:
        revision = lab.revise(
            result, "2020-03-29T02:30:00.000001", reason=text, result_text=text
        )
    lab.add("result_revisions", **revision)
    lab.revise(result, "2020-01-01", "Delete ")
    invalid_revisions = [
        lab.revise(result, "2020-01-01", cas_rn=None),
        lab.revise(result, "2020-01-01", "patch"),
    ]
    revisions_df = LabTables(spark, lab.write()).raw("result_revisions")
    write_revision_files(revisions_df.repartition(3), str(tmp_path / "exports"))

    loaded_df = load_revision_files(spark, str(tmp_path / "exports"), output_dir)
    assert_same_rows(loaded_df.drop("accepted"), revisions_df.distinct())
    quarantined_df = read_and_verify_table(
        spark, f"{output_dir}/checked_revisions/outcome={QUARANTINED}"
    )
    assert to_sorted_rows(quarantined_df, "revision_id", "accepted") == [
        (row["revision_id"], False) for row in invalid_revisions
    ]


def test_passed_and_quarantined_results_together_equal_input(
    spark, awkward_data, output_dir
):
    for _ in range(2):
        validate_results(spark, awkward_data, output_dir)
    checked_df = read_and_verify_table(spark, f"{output_dir}/checked_results")
    assert_same_rows(
        checked_df.drop("problems", "outcome"),
        LabTables(spark, awkward_data).raw("results"),
    )
    assert set(
        to_sorted_rows(checked_df.filter(checked_df.outcome == PASSED), "problems")
    ) == {(None,)}


def test_validation_parallelism_scales_with_row_count(
    spark, lab, output_dir, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 10, raising=False)
    for _ in range(400):
        lab.result(lab.sample(), "A", "1")
    original_shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    validate_results(spark, lab.write(), output_dir)
    rows_per_file = [
        pq.read_metadata(file).num_rows for file in Path(output_dir).rglob("*.parquet")
    ]
    assert sum(rows_per_file) == 400 and max(rows_per_file) <= 25
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_shuffle_partitions


def test_revision_merge_is_idempotent_and_order_independent(
    spark, awkward_data, output_dir
):
    tables = LabTables(spark, awkward_data)
    store = RevisedResultsStore(spark, output_dir)
    for batch in (2, 0, "results", 1, 0):
        if batch == "results":
            store.merge(get_original_versions(tables.raw("results")))
        else:
            store.merge(
                get_revised_versions(
                    tables.raw("result_revisions").filter(
                        f"pmod(hash(revision_id), 3) = {batch}"
                    )
                )
            )
    merged_df = read_and_verify_table(spark, f"{output_dir}/results").drop(
        "range_start"
    )
    assert_same_rows(merged_df, run_sql(MERGE_RESULT_REVISIONS_SQL, awkward_data))


def test_interleaved_results_and_revisions_match_full_recompute_after_each_delivery(
    spark, lab, output_dir
):
    def refresh_and_verify(with_stream: bool = False):
        tables = LabTables(spark, lab.write())
        expected = run_sql(MERGE_RESULT_REVISIONS_SQL, lab.folder)
        assert_same_rows(
            merge_result_revisions(spark, tables, f"{output_dir}/merged"), expected
        )
        if with_stream:
            stream_label_table(spark, tables, output_dir=output_dir)
        changes = to_sorted_rows(
            refresh_label_table(spark, tables, output_dir=output_dir),
            "sys_loc_code",
            "change_kind",
        )
        revised_sql = (
            f"(SELECT *, changed_at AS loaded_at FROM ({MERGE_RESULT_REVISIONS_SQL}))"
        )
        assert_same_rows(
            LabelStore(tables, output_dir).read(),
            run_sql(detects_table_sql(revised_sql), lab.folder),
        )
        return changes

    first_result = lab.result(lab.sample(), "A", "1")
    assert refresh_and_verify(with_stream=True) == []

    lab.revise(first_result, "2020-01-01", result_text="2")
    late_result = lab.result(lab.sample(location="LATE"), "A", "3")
    lab.rows["results"].remove(late_result)
    lab.revise(late_result, "2020-01-01", "delete")
    assert refresh_and_verify() == [("MW-1", "changed")]

    lab.add("results", **late_result)
    lab.result(lab.sample(location="NEW"), "A", "4")
    assert refresh_and_verify() == [("NEW", "added")]
    assert refresh_and_verify(with_stream=True) == [("NEW", "added")]


def test_large_delivery_is_range_partitioned_before_write(
    spark, lab, output_dir, monkeypatch
):
    monkeypatch.setattr(ranged, "ROWS_PER_RANGE", 40)
    sample = lab.sample()
    results = [lab.result(sample, "A", "1") for _ in range(100)]
    lab.revise(results[3], "2020-01-01", "delete")
    lab.revise(results[70], "2020-01-01", result_text="2")
    merged_df = merge_result_revisions(spark, lab.write(), output_dir)
    assert_same_rows(merged_df, run_sql(MERGE_RESULT_REVISIONS_SQL, lab.folder))
    assert len(list(Path(output_dir, "results").glob("range_start=*"))) > 2
    assert not Path(output_dir, "_replaced").exists()


def test_merge_limits_rows_per_task(spark, lab, output_dir, monkeypatch):
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 25)
    original_split_large = ranged.RangePartitionedTable._split_large
    max_partition_sizes = []

    def record_max_partition_size(table, df, ranges):
        max_partition_sizes.append(
            max(
                count
                for _, count in df.groupBy(F.spark_partition_id()).count().collect()
            )
        )
        return original_split_large(table, df, ranges)

    monkeypatch.setattr(
        ranged.RangePartitionedTable, "_split_large", record_max_partition_size
    )
    sample = lab.sample()
    original_open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    for _ in range(2):
        results = [lab.result(sample, "A", "1") for _ in range(150)]
        lab.revise(results[0], "2020-01-01", "delete")
        for result in results[1:60]:
            lab.revise(result, "2020-01-01", result_text="2")
        merged_df = merge_result_revisions(spark, lab.write(), output_dir)
    assert_same_rows(merged_df, run_sql(MERGE_RESULT_REVISIONS_SQL, lab.folder))
    assert max(max_partition_sizes) <= 2 * workspace.ROWS_PER_TASK
    assert spark.conf.get("spark.sql.files.openCostInBytes") == original_open_cost


def test_earlier_deletes_do_not_affect_other_results_or_partitions(
    spark, lab, output_dir, monkeypatch
):
    monkeypatch.setattr(ranged, "ROWS_PER_RANGE", 20)
    sample = lab.sample()
    results = [lab.result(sample, "A", "1") for _ in range(40)]
    restored, duplicated, corrected, in_other_range = *results[:3], results[-1]
    lab.add("results", **duplicated)
    for result in (restored, in_other_range, corrected | {"result_id": None}):
        lab.revise(result, "2020-02-01", "delete")
    merge_result_revisions(spark, lab.write(), output_dir)
    lab.revise(restored, "2020-03-01", result_text="revived")
    merge_result_revisions(spark, lab.write(), output_dir)
    lab.revise(corrected, "2020-01-01", result_text="corrected")
    lab.revise(corrected, "2020-01-01", result_id=None, result_text="without id")

    merged_df = merge_result_revisions(spark, lab.write(), output_dir)
    assert to_sorted_rows(merged_df, "result_text") == [("1",)] * 38 + [
        ("corrected",),
        ("revived",),
        ("without id",),
    ]
    replaced_partitions = [
        list(path.glob("range_start=*"))
        for path in Path(output_dir, "_replaced").glob("results-*")
    ]
    assert list(map(len, replaced_partitions)) == [1, 1]


def test_late_arriving_stale_upsert_does_not_restore_deleted_result(
    spark, lab, output_dir
):
    deleted = lab.result(lab.sample(), "A", "1")
    corrected = lab.result(lab.sample(), "A", "2", loaded_at=datetime(2030, 1, 1))
    lab.revise(deleted, "2020-02-01", "delete")
    assert to_sorted_rows(
        merge_result_revisions(spark, lab.write(), output_dir), "result_text"
    ) == [("2",)]
    lab.revise(deleted, "2020-01-01")
    lab.revise(corrected, "2020-01-01", result_text="2.50")
    assert to_sorted_rows(
        merge_result_revisions(spark, lab.write(), output_dir), "result_text"
    ) == [("2.50",)]


def test_refresh_returns_label_changes_and_is_idempotent(
    spark, lab, output_dir, monkeypatch
):
    unrevised_sample = lab.sample()
    cleared_sample = lab.sample(location="MW-2")
    detected_sample = lab.sample()
    lab.result(unrevised_sample, "A", "1")
    lab.result(lab.sample(location="UNTOUCHED"), "A", "1")
    lab.result(cleared_sample, "B", "1", "N")
    lab.revise(lab.result(cleared_sample, "A", "5"), "2020-01-01", "delete")
    for cas_rn in ("A", "Longer name"):
        lab.revise(
            lab.result(detected_sample, cas_rn, "1", "N"), "2020-01-01", detect_flag="Y"
        )
    tables = LabTables(spark, lab.write())
    revised_df = merge_result_revisions(spark, tables).withColumnRenamed(
        "changed_at", "loaded_at"
    )
    expected = detects_report(spark, tables.substitute(results=revised_df)).toArrow()

    changes_df = refresh_label_table(spark, tables, output_dir=output_dir)
    assert to_sorted_rows(
        changes_df, "sample_id", "units", "change_kind", "old_results", "new_results"
    ) == [
        (unrevised_sample["sample_id"], "ug/l", "changed", 1, 1),
        (cleared_sample["sample_id"], "--", "added", None, 0),
        (cleared_sample["sample_id"], "ug/l", "removed", 1, None),
        (detected_sample["sample_id"], "--", "removed", 0, None),
        (detected_sample["sample_id"], "ug/l", "added", None, 2),
    ]
    assert_same_rows(LabelStore(tables, output_dir).read(), expected)

    stored_files = set(Path(output_dir, "labels").rglob("*"))
    monkeypatch.setattr(
        LabelStore,
        "absorb",
        lambda *_: pytest.fail("nothing is new, so nothing may be read"),
    )
    assert_same_rows(
        refresh_label_table(spark, tables, output_dir=output_dir), changes_df
    )
    with pytest.raises(ValueError, match="was made with"):
        refresh_label_table(
            spark, tables, replace(VOLATILES, facility_id=2), output_dir
        )
    assert set(Path(output_dir, "labels").rglob("*")) == stored_files


def test_refresh_scans_each_batch_twice(spark, lab, output_dir, monkeypatch):
    scan_counts = track_batch_scans(monkeypatch, refresh)
    for location in ("FIRST", "SECOND"):
        lab.revise(
            lab.result(lab.sample(location=location), "A", "1"),
            "2020-01-01",
            result_text="2",
        )
        changes_df = refresh_label_table(spark, lab.write(), output_dir=output_dir)
        assert to_sorted_rows(changes_df, "sys_loc_code") == [(location,)]
    assert scan_counts == [2, 2]


@pytest.mark.parametrize("revised", [1, 4])
def test_batch_computes_labels_for_affected_locations_once(
    spark, lab, output_dir, revised
):
    results = [lab.result(lab.sample(location=f"MW-{i}"), "A", "1") for i in range(5)]
    for result in results[:revised]:
        lab.revise(result, "2020-01-01", result_text="2")
    tables = LabTables(spark, lab.write())
    changed_locations = []
    store = LabelStore(tables, output_dir)

    def record_changes(old_df, new_df):
        changed_locations.extend(
            to_sorted_rows(labels_df, "sys_loc_code") for labels_df in (old_df, new_df)
        )
        assert not any("coordinates" in path for path in new_df.inputFiles())

    store.absorb(get_original_versions(tables.raw("results")))
    store.absorb(get_revised_versions(tables.raw("result_revisions")), record_changes)
    assert changed_locations == [[(f"MW-{i}",) for i in range(revised)]] * 2
    expected = [(f"MW-{i}", ["2" if i < revised else "1"]) for i in range(5)]
    assert to_sorted_rows(store.read(), "sys_loc_code", "label_cells") == expected


def test_refresh_clears_previous_location_when_result_moves_again(
    spark, lab, output_dir
):
    moved_result = lab.result(lab.sample(location="FIRST"), "A", "5")
    for day, location in enumerate(["SECOND", "THIRD"], 1):
        destination_result = lab.result(lab.sample(location=location), "B", "1", "N")
        lab.revise(
            moved_result, f"2020-01-0{day}", test_id=destination_result["test_id"]
        )
        tables = LabTables(spark, lab.write())
        refresh_label_table(spark, tables, output_dir=output_dir)
    labels_df = LabelStore(tables, output_dir).read()
    assert to_sorted_rows(labels_df, "sys_loc_code", "units") == [
        ("SECOND", "--"),
        ("THIRD", "ug/l"),
    ]


def test_as_of_report_excludes_data_received_after_cutoff(spark, lab):
    sample = lab.sample()
    first_result = lab.result(sample, "A", "1", loaded_at=datetime(2020, 1, 1))
    lab.revise(first_result, "2020-01-31T23:59:59", result_text="2")
    lab.revise(
        first_result,
        "2020-01-31T23:59:59",
        result_text="3",
        received_at=datetime(2020, 2, 1),
    )
    lab.result(sample, "B", "9", loaded_at=datetime(2020, 2, 1))
    assert to_sorted_rows(
        detects_report_as_of(spark, lab.write(), day=date(2020, 1, 31)), "label_cells"
    ) == [(["2"],)]
