"""Test the SQL BPE encoder against tiktoken and verify the encode/decode round trip."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sitelabels.llm import queries
from sitelabels.llm.bpe import decode_documents, encode_documents, round_trip_documents
from sitelabels.llm.bpe_codec import Codec, Vocabulary
from sitelabels.llm.documents import read_documents
from sitelabels.llm.pretokenize import resolve_tokenizer_path
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)

EDGE_CASE_CHARACTERS = "ast'rel1.,-_ \n\t\r\x00\x1c\x85\xa0  　éàß日😀"


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_file(resolve_tokenizer_path(queries.MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def codec(vocabulary) -> Codec:
    return Codec(vocabulary)


@pytest.fixture(scope="module")
def library_ids(codec):
    return make_reference_encoder(codec)


def make_reference_encoder(codec: Codec):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=codec.pattern.pattern,
        mergeable_ranks=codec.ranks,
        special_tokens={},
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@settings(deadline=None, max_examples=40)
@given(st.lists(st.text(EDGE_CASE_CHARACTERS, max_size=40), min_size=1, max_size=20))
def test_edge_case_texts_match_tiktoken_and_round_trip(codec, library_ids, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(library_ids, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_very_long_words_match_tiktoken(codec, library_ids):
    letters = "".join(random.Random(1).choices("etaoin", k=9_000))
    texts = [
        "x" + "a" * 50_001,
        " " * 3_000 + "z",
        "-=" * 2_000,
        "日本語" * 700,
        letters,
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


@pytest.mark.parametrize("pattern", [r" ?[ab]+| ", r"\S{1,5}|\s"])
def test_arbitrary_merge_ranks_and_custom_pattern_match_tiktoken(pattern):
    rng = random.Random(2)
    merged_tokens = list(
        dict.fromkeys(
            "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(40)
        )
    )
    tokens = [bytes([byte]) for byte in range(256)] + merged_tokens
    codec = Codec(
        Vocabulary.from_ranks(
            {token: rank for rank, token in enumerate(tokens)}, pattern
        )
    )
    texts = [
        "".join(rng.choices("ab", k=length))
        for length in (*range(1, 60), 129, 300, 700)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(make_reference_encoder(codec), texts)
    )


def test_handles_edge_case_rows_and_column_name_conflicts(
    spark, vocabulary, library_ids
):
    documents = [
        *make_edge_case_documents(),
        (9, generate_text(random.Random(3), 150_000)),
        (10, "a <|endoftext|> b"),
    ]
    docs_df = create_documents_df(spark, documents, ["token_ids", "decoded", "word"])
    rows = decode_documents(encode_documents(docs_df, vocabulary), vocabulary).collect()
    assert [(row.doc_id, row.token_ids, row.decoded, row.word) for row in rows] == [
        (doc_id, library_ids(text), (text or "").encode(), "mine")
        for doc_id, text in documents
    ]


def test_handles_empty_input(spark, vocabulary):
    assert (
        round_trip_documents(create_documents_df(spark, []), vocabulary).collect() == []
    )


def test_decode_handles_null_and_invalid_token_ids(spark, vocabulary, library_ids):
    # Synthetic, deliberately corrupted token IDs.
    input_ids = [
        None,
        library_ids("ok") + b"\xff\xff\xff\x7f",
        b"\x01\x00\x00",
        library_ids("ok"),
    ]
    docs_df = spark.createDataFrame(
        [(ids,) for ids in input_ids], "token_ids binary"
    ).coalesce(1)
    assert [row.decoded for row in decode_documents(docs_df, vocabulary).collect()] == [
        b"",
        None,
        None,
        b"ok",
    ]


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(
    spark, small_data, library_ids
):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library_ids(text)
        return (
            doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = {
        build_expected_row(row.doc_id, row.text)
        for row in read_documents(spark, small_data).collect()
    }
    assert (
        set(map(tuple, queries.bpe_round_trip(spark, small_data).collect())) == expected
    )
