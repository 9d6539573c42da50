"""Helpers for counting how many times a job scans its input."""

from __future__ import annotations

from collections.abc import Callable
from types import ModuleType

import pytest
from pyspark.sql import DataFrame

from sitelabels.streaming.sinks import fold_stream


def with_scan_counter(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return a copy of `df`, opaque to the optimizer like a micro-batch, and a function giving its scan count."""
    spark, rows = df.sparkSession, df.collect()
    rows_read = spark.sparkContext.accumulator(0)

    def count_row(row):
        rows_read.add(1)
        return row

    counted_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2).map(count_row), df.schema
    )
    return counted_df, lambda: rows_read.value / len(rows)


def track_batch_scans(
    monkeypatch: pytest.MonkeyPatch, job_module: ModuleType
) -> list[float]:
    """Patch the module's `fold_stream` and return a list that collects the scan count of each later micro-batch."""
    scan_counts = []

    def tracked_fold_stream(stream, output_dir, table, apply_batch, **options):
        def apply_and_count_scans(batch_df, batch_id):
            counted_df, get_scan_count = with_scan_counter(batch_df)
            apply_batch(counted_df, batch_id)
            scan_counts.append(get_scan_count())

        fold_stream(stream, output_dir, table, apply_and_count_scans, **options)

    monkeypatch.setattr(job_module, "fold_stream", tracked_fold_stream)
    return scan_counts
