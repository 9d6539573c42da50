"""Byte-level BPE encoding and decoding of documents, using one `Codec` per partition.

No shuffle is required. `token_ids` is a binary column of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelabels.llm.arrays import apply_arrow_kernel
from sitelabels.llm.bpe_codec import Codec, Vocabulary
from sitelabels.llm.documents import text_or_empty

SLICE_BYTES = 8 << 20


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `token_ids`, without special tokens, and keep all other columns.

    Null or empty text produces no tokens, and long texts and words are never truncated. Rows are encoded independently,
    so null ids, duplicate ids and duplicate rows need no special handling. Empty input produces empty output.
    """
    return docs.withColumn(
        "token_ids", _run_codec(docs, vocabulary, Codec.encode, _valid_text(), "binary")
    )


def decode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `decoded`, the bytes decoded from `token_ids`: empty for null input, null if any id is invalid."""
    token_ids = F.coalesce("token_ids", F.lit(b""))
    return docs.withColumn(
        "decoded", _run_codec(docs, vocabulary, Codec.decode, token_ids, "binary")
    )


def round_trip_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Equivalent to `encode_documents` followed by `decode_documents`, but uses one Python worker per task, not two."""

    def encode_and_decode(codec: Codec, texts: pa.Array) -> pa.Array:
        token_ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [token_ids, codec.decode(token_ids)], ["token_ids", "decoded"]
        )

    result = _run_codec(
        docs,
        vocabulary,
        encode_and_decode,
        _valid_text(),
        "token_ids binary, decoded binary",
    )
    return docs.withColumns({name: result[name] for name in ("token_ids", "decoded")})


def _valid_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _run_codec(
    docs: DataFrame,
    vocabulary: Vocabulary,
    codec_fn: Callable[[Codec, pa.Array], pa.Array],
    column: Column,
    result_type: str,
) -> Column:
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))
    return apply_arrow_kernel(
        column,
        lambda: partial(codec_fn, Codec(Vocabulary(**broadcast_vocab.value))),
        result_type,
        SLICE_BYTES,
    )
