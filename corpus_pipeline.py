"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last preserve
the input columns, regardless of their names. Nulls in other columns pass through, long texts are never truncated,
and empty input produces empty output. Where order matters, null ids sort last and ties on id are broken by text
hash. Duplicate rows are treated identically until the near-duplicate stage keeps one of them.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from sitelabels import build_session
from sitelabels.llm.documents import WORD_PATTERN, read_documents, read_labels
from sitelabels.llm.line_dedup import drop_duplicate_lines
from sitelabels.llm.packing import tokenize_and_split, pack_pieces
from sitelabels.llm.pii import mask_personal_data
from sitelabels.llm.pretokenize import resolve_tokenizer_path
from sitelabels.llm.quality import filter_by_quality, train_quality_model
from sitelabels.llm.queries import PLACEMENT_COLUMNS, TRAINING_TOKENIZER
from sitelabels.llm.simhash import drop_near_duplicates
from sitelabels.sources.workspace import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or a model trained on `labels`, including null and empty texts."""
    return filter_by_quality(
        docs, train_quality_model(docs, read_labels(spark, sf_dir))
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines. All rows are kept, including those with null text."""
    return drop_duplicate_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of near duplicates. Null texts form one group, and blank texts are all dropped."""
    deduped_df = drop_near_duplicates(docs, shingle_words=3, max_distance=3)
    return deduped_df.filter(
        deduped_df["text"].isNull() | deduped_df["text"].rlike(WORD_PATTERN)
    )


def mask_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder naming its type. All rows are kept, including those with null text."""
    return mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ids, assigned sequence and offset. Null text is treated as empty."""
    return pack_pieces(
        tokenize_and_split(docs, resolve_tokenizer_path(TRAINING_TOKENIZER))
    ).select(*PLACEMENT_COLUMNS, "token_ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("pii", mask_pii),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each output as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
