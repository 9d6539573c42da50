"""Lossless CSV export and import of result revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelabels.sources.delimited import read_csv, write_csv
from sitelabels.sources.schemas import get_schema


def write_revision_files(revisions_df: DataFrame, path: str) -> None:
    """Export revisions as CSV to a new directory."""
    write_csv(revisions_df.select(*get_schema("result_revisions").names), path)


def read_revision_files(spark: SparkSession, path: str) -> DataFrame:
    """Read exported revisions. A mismatched header or malformed field fails the job."""
    return read_csv(spark, path, get_schema("result_revisions"))
