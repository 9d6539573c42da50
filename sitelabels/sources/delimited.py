"""Lossless reading and writing of UTF-8 CSV files with a header row.

Fields are quoted as in RFC 4180. A null is written as an empty field, and an empty string as `""`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Multiline CSV files are not splittable and are each read by a single task, so cap their size.
ROWS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from the data.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write the DataFrame as CSV to a new directory."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by `write_csv`. A mismatched header or malformed field fails the job."""
    # Spark reads any string equal to `nullValue` as null, so use a sentinel that appears in no file.
    options = {
        "nullValue": uuid.uuid4().hex,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **options, maxColumns=2 * len(schema))
        .csv(path)
    )
