"""Helpers for reading the documents table and deriving its row keys and sort order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOC_KEY_COLUMNS = ["doc_order", "doc_key"]
NULL_ID_SORT_ORDER = 2**63 - 1
_ROW_OVERHEAD_BYTES = 32


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def read_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/labels.parquet")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """Split the text into non-empty words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def identity() -> list[Column]:
    """Return the non-null `doc_order` and `doc_key` columns, which form a document's composite key and sort order."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(NULL_ID_SORT_ORDER)).alias("doc_order"),
        F.xxhash64(doc_id, text_or_empty()).alias("doc_key"),
    ]


def nest_document(docs: DataFrame, *working_columns: Column) -> DataFrame:
    """Nest the input columns in a `document` struct so their names cannot collide with the working columns."""
    return docs.select(F.struct("*").alias("document"), *working_columns)


def unnest_document(
    nested_df: DataFrame, new_columns: Mapping[str, Column]
) -> DataFrame:
    """Flatten the `document` struct and add `new_columns`, replacing any existing column with the same name."""
    input_columns = {
        name.lower(): F.col("document")[name].alias(name)
        for name in nested_df.schema["document"].dataType.names
    }
    return nested_df.select(
        *(
            input_columns
            | {name: column.alias(name) for name, column in new_columns.items()}
        ).values()
    )


def update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` after the text is rewritten, if the column exists and is an int or bigint."""
    length_type = dict(docs.dtypes).get("n_chars")
    return (
        docs.withColumn("n_chars", F.length("text").cast(length_type))
        if length_type in ("int", "bigint")
        else docs
    )


def estimate_total_bytes(docs: DataFrame) -> int:
    """Estimate the in-memory size of the documents in bytes, including a fixed per-row overhead."""
    return (
        docs.agg(F.sum(F.octet_length(text_or_empty()) + _ROW_OVERHEAD_BYTES)).first()[
            0
        ]
        or 0
    )
