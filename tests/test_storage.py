"""Test table storage, the checkpoint directory and broadcast size thresholds."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sitelabels import LabTables
from sitelabels.sources import files, ranged
from sitelabels.sources.label_tables import write_label_table
from sitelabels.sources.ranged import RangePartitionedTable
from sitelabels.sources.stored import PartitionedTable, overwrite_table
from sitelabels.sources.tables import MAX_LOOKUP_ROWS, collect_lookup_rows
from sitelabels.sources.workspace import get_checkpoint_dir
from tests.support.compare import read_and_verify_table, to_sorted_rows
from tests.support.passes import with_scan_counter


def create_part_text_df(spark, *rows):
    return spark.createDataFrame(list(rows), "part long, text string")


def test_overwrite_replaces_table_for_all_readers_and_archives_old_files(
    spark, output_dir
):
    for text in ("old", "new"):
        overwrite_table(create_part_text_df(spark, (1, text)), f"{output_dir}/table")
    assert to_sorted_rows(read_and_verify_table(spark, f"{output_dir}/table")) == [
        (1, "new")
    ]
    (archive_dir,) = Path(output_dir, "_replaced").iterdir()
    assert to_sorted_rows(spark.read.parquet(str(archive_dir))) == [(1, "old")]


def test_partition_overwrite_preserves_other_partitions_and_metadata(spark, output_dir):
    table = PartitionedTable(spark, output_dir, "part")
    table.replace(create_part_text_df(spark, (1, "a"), (2, "b"), (-3, "c")), batch_id=0)
    table.replace(
        create_part_text_df(spark, (1, "new"), (4, "d")),
        partitions=[1, 2, 4],
        by="second",
    )

    expected = [(-3, "c"), (1, "new"), (4, "d")]
    assert (
        to_sorted_rows(table.read())
        == to_sorted_rows(read_and_verify_table(spark, output_dir), "part", "text")
        == expected
    )
    assert to_sorted_rows(table.read([2])) == []
    Path(output_dir, "_updates", "0000000001.json").unlink()
    assert table.notes() == {"batch_id": 0, "by": "second"}


@pytest.mark.parametrize("moves_done", range(4))
def test_update_interrupted_between_renames_is_rolled_forward(
    spark, output_dir, monkeypatch, moves_done
):
    table = PartitionedTable(spark, output_dir, "part")
    original_move = files.move
    allowed_moves = iter(range(moves_done))
    table.replace(create_part_text_df(spark, (1, "a"), (2, "b"), (3, "c")))

    def fail_after_allowed_moves(*args):
        if next(allowed_moves, None) is None:
            raise OSError("stopped")
        original_move(*args)

    with monkeypatch.context() as patcher, pytest.raises(OSError, match="stopped"):
        patcher.setattr(files, "move", fail_after_allowed_moves)
        table.replace(
            create_part_text_df(spark, (1, "new")), partitions=[1, 2], batch_id=1
        )
    assert table.notes() == {"batch_id": 1}
    assert to_sorted_rows(read_and_verify_table(spark, output_dir), "part", "text") == [
        (1, "new"),
        (3, "c"),
    ]


def test_failed_write_leaves_table_unchanged(spark, output_dir):
    table = PartitionedTable(spark, output_dir, "part")
    table.replace(create_part_text_df(spark, (1, "a")))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            create_part_text_df(spark, (1, "b")).withColumn(
                "text", F.raise_error("stopped").cast("string")
            )
        )
    with pytest.raises(ValueError, match="outside"):
        table.replace(create_part_text_df(spark, (2, "b")), partitions=[1])
    assert (
        to_sorted_rows(table.read())
        == to_sorted_rows(read_and_verify_table(spark, output_dir), "part", "text")
        == [(1, "a")]
    )


def test_accidental_overwrites_and_missing_table_reads_raise(
    spark, tmp_path, output_dir
):
    write_label_table(create_part_text_df(spark, (1, "a")), output_dir)
    with pytest.raises(FileExistsError):
        write_label_table(
            create_part_text_df(spark, (1, "b")), output_dir, replace=False
        )
    with pytest.raises(FileExistsError, match="left as it is"):
        overwrite_table(create_part_text_df(spark, (1, "b")), str(tmp_path))
    with pytest.raises(FileExistsError):
        files.write_text_atomically(spark, f"{output_dir}/_SUCCESS", "{}")
    with pytest.raises(FileNotFoundError):
        PartitionedTable(spark, f"{output_dir}/absent", "part").read()


@pytest.mark.parametrize("key", ["id", "xxhash64(id)"])
def test_single_row_merge_write_amplification_is_bounded(
    spark, output_dir, monkeypatch, key
):
    monkeypatch.setattr(ranged, "ROWS_PER_RANGE", 1000)

    def merge_and_count_bytes(start: int, end: int) -> int:
        existing_files = set(Path(output_dir).rglob("*.parquet"))
        counts_df = spark.range(start, end).withColumn("n", F.lit(1))
        RangePartitionedTable(spark, output_dir, key).merge(
            counts_df, lambda rows: rows.groupBy("id").agg(F.sum("n").alias("n"))
        )
        return sum(
            file.stat().st_size
            for file in set(Path(output_dir).rglob("*.parquet")) - existing_files
        )

    merge_and_count_bytes(0, 300)
    baseline_bytes = merge_and_count_bytes(7, 8)
    merge_and_count_bytes(300, 3_000)
    merge_and_count_bytes(3_000, 30_000)
    assert merge_and_count_bytes(7, 8) < 3 * baseline_bytes
    assert to_sorted_rows(read_and_verify_table(spark, output_dir), "id", "n") == [
        (i, 3 if i == 7 else 1) for i in range(30_000)
    ]


def highest_of_each_id(rows, same_id):
    return (
        rows.withColumn("highest", F.max("n").over(same_id))
        .filter("n = highest")
        .drop("highest")
    )


def test_upsert_with_range_split_scans_changes_twice(spark, output_dir, monkeypatch):
    monkeypatch.setattr(ranged, "ROWS_PER_RANGE", 200)
    monkeypatch.setattr(ranged, "ROWS_PER_TASK", 50)
    changes_df, get_scan_count = with_scan_counter(
        spark.range(1000).withColumn("n", F.lit(1))
    )
    RangePartitionedTable(spark, output_dir, "id").upsert(
        changes_df, "id", highest_of_each_id
    )
    assert get_scan_count() == 2
    assert to_sorted_rows(read_and_verify_table(spark, output_dir), "id") == [
        (i,) for i in range(1000)
    ]


def test_upsert_distributes_skewed_key_across_tasks_in_one_shuffle(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(ranged, "ROWS_PER_RANGE", 20_000)
    monkeypatch.setattr(ranged, "ROWS_PER_TASK", 5_000)

    def resolve_conflicts(rows, same_id):
        resolved_df = highest_of_each_id(rows, same_id)
        assert (
            resolved_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange")
            == 1
        )
        return resolved_df

    changes_df = spark.range(100_000).selectExpr(
        "id", "IF(id % 2 = 0, 7, id) AS site", "1 AS n"
    )
    RangePartitionedTable(spark, output_dir, "site").upsert(
        changes_df, "id", resolve_conflicts
    )
    row_counts = [
        pq.read_metadata(file).num_rows for file in Path(output_dir).rglob("*.parquet")
    ]
    assert sum(row_counts) == 100_000 and max(row_counts) < 10_000


def test_upsert_preserves_null_keys_and_duplicates_and_accepts_empty_input(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(ranged, "ROWS_PER_RANGE", 10)
    initial_rows = [(i, 1) for i in range(-20, 20)] + [(None, 1), (5, 1)]
    for rows in ([], initial_rows, [(19, 2)], [], [(None, 2), (None, 2)]):
        changes_df = spark.createDataFrame(rows, "id long, n int")
        RangePartitionedTable(spark, output_dir, "id").upsert(
            changes_df, "id", highest_of_each_id
        )
    expected = [(i, 1) for i in range(-20, 19)] + [
        (5, 1),
        (19, 2),
        (None, 2),
        (None, 2),
    ]
    assert Counter(
        to_sorted_rows(RangePartitionedTable(spark, output_dir, "id").read())
    ) == Counter(expected)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_chained_table_filters_are_cumulative(spark, lab):
    for sample_code, facility, task in (
        ("KEPT", 1, "Q1"),
        ("KEPT", 2, "Q1"),
        ("KEPT-NOT", 1, "Q2"),
        ("OTHER", 1, "Q1"),
    ):
        lab.sample(sample_code, facility=facility, task=task)
    tables = (
        LabTables(spark, lab.write())
        .for_facility(1)
        .where_samples(lambda rows: rows.filter("task_code = 'Q1'"))
    )
    tables = tables.where_samples(
        lambda rows: rows.filter("sys_sample_code LIKE 'KEPT%'")
    )
    assert to_sorted_rows(tables.read("samples"), "facility_id", "sys_sample_code") == [
        (1, "KEPT")
    ]
    assert tables.for_facility(2).read("samples").count() == 0


def test_oversized_lookup_table_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="catalogue"):
        collect_lookup_rows(spark.range(MAX_LOOKUP_ROWS + 1))


def test_unbounded_tables_are_broadcast_only_below_threshold(
    spark, configure, small_data
):
    def has_broadcast_hint(table_name):
        return (
            "broadcast"
            in LabTables(spark, small_data)
            .lookup(table_name)
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )

    assert has_broadcast_hint("tests")
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert not has_broadcast_hint("tests")
    assert has_broadcast_hint("analytes")
