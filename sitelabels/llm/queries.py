"""Queries that run each operator on a directory's `documents` table and report counts and digests instead of text.

Digests make two runs cheap to compare. To get the actual texts, spans, token ids or files, call the operators directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.llm.bpe import round_trip_documents
from sitelabels.llm.bpe_codec import Vocabulary
from sitelabels.llm.documents import read_documents, read_labels, words
from sitelabels.llm.line_dedup import report_duplicate_lines
from sitelabels.llm.packing import tokenize_and_split, pack_pieces
from sitelabels.llm.pii import find_personal_data
from sitelabels.llm.pretokenize import resolve_tokenizer_path
from sitelabels.llm.quality import score_quality, train_quality_model
from sitelabels.llm.shards import ShardLayout, write_training_shards
from sitelabels.llm.simhash import group_near_duplicates
from sitelabels.llm.substring_dedup import remove_repeated_passages
from sitelabels.llm.suffix_dedup import remove_repeated_bytes
from sitelabels.sources.workspace import new_temp_path

TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_OF_TEXT_ID = 50256
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
COUNTED_KINDS = ("email", "ip", "card", "phone")
PLACEMENT_COLUMNS = (
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main statistics and filter result, using a model trained on the `labels` table."""
    docs = read_documents(spark, sf_dir)
    scored = score_quality(docs, train_quality_model(docs, read_labels(spark, sf_dir)))
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select(
        "doc_id", *stat_columns, "base_failed", "kept", "quality_score"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicates of earlier passages, and a digest of the rest."""
    kept_digest = F.sha2(F.array_join(words(F.col("text")), " "), 256)
    deduped = remove_repeated_passages(read_documents(spark, sf_dir))
    return deduped.select(
        "doc_id", "n_words", "n_removed", kept_digest.alias("kept_sha256")
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of bytes removed as duplicates of earlier documents, and a digest of the rest."""
    return remove_repeated_bytes(read_documents(spark, sf_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's lines removed as exact or near duplicates of earlier lines, and the remaining text."""
    deduped = report_duplicate_lines(read_documents(spark, sf_dir))
    return deduped.selectExpr(
        "doc_id", "n_lines", "size(removed_lines) AS n_removed", "removed_lines", "text"
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    vocabulary = Vocabulary.from_file(
        resolve_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    return round_trip_documents(read_documents(spark, sf_dir), vocabulary).selectExpr(
        "doc_id",
        "octet_length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the lowest id in its near-duplicate group."""
    groups = group_near_duplicates(read_documents(spark, sf_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_layout(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece by sequence packing."""
    pieces = tokenize_and_split(
        read_documents(spark, sf_dir),
        resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir),
    )
    return pack_pieces(pieces.drop("token_ids")).select(*PLACEMENT_COLUMNS)


def training_shards(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled binary shards, by default to a shared temp directory, and return the index."""
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    output_dir = output_dir or new_temp_path(spark, "shards")
    return write_training_shards(
        read_documents(spark, sf_dir),
        tokenizer_path,
        output_dir,
        ShardLayout(END_OF_TEXT_ID),
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the four most common kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )
