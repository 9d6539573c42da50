"""Test training shards by reading them back and restoring the original sequence order."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sitelabels.llm import queries
from sitelabels.llm.documents import read_documents
from sitelabels.llm.feistel import FeistelPermutation
from sitelabels.llm.pretokenize import resolve_tokenizer_path
from sitelabels.llm.shards import (
    ShardLayout,
    read_sequences,
    shard_filename,
    write_training_shards,
)
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)

LAYOUT = ShardLayout(
    queries.END_OF_TEXT_ID,
    sequence_length=64,
    sequences_per_shard=400,
    stream_bytes=60_000,
)
DOCUMENTS = [*make_edge_case_documents(), (9, generate_text(random.Random(1), 30_000))]


def write(docs_df, shard_dir: Path, layout: ShardLayout = LAYOUT, **options):
    return write_training_shards(
        docs_df,
        resolve_tokenizer_path(queries.TRAINING_TOKENIZER),
        str(shard_dir),
        layout,
        **options,
    )


def read_shard_bytes(shard_dir: Path) -> list[bytes]:
    return [path.read_bytes() for path in sorted(shard_dir.glob("shard-*.bin"))]


def decode_shard_texts(shard_dir: Path, index: list) -> Counter:
    sequences = list(read_sequences(shard_dir.as_uri()))
    token_ids = np.concatenate(
        [
            sequences[row.slot][: row.n_tokens]
            for row in sorted(index, key=lambda r: r.sequence_no)
        ]
    )
    documents = np.split(
        token_ids, np.flatnonzero(token_ids == queries.END_OF_TEXT_ID) + 1
    )[:-1]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TRAINING_TOKENIZER))
    return Counter(tokenizer.decode(document.tolist()) for document in documents)


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory) -> tuple[Path, list]:
    shard_dir = tmp_path_factory.mktemp("shards") / "with blank"
    return (
        shard_dir,
        write(
            create_documents_df(spark, DOCUMENTS, ["slot", "shard", "stream", "ids"]),
            shard_dir,
        ).collect(),
    )


@settings(deadline=None)
@given(st.integers(0, 3000), st.integers())
def test_permutation_is_bijective_and_invertible(size, key):
    permutation = FeistelPermutation(size, key)
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == list(permutation.backward(slots)) == list(range(size))


def test_permutation_decorrelates_adjacent_indices():
    slots = FeistelPermutation(10**12, 1).forward(np.arange(20_000))
    assert (
        abs(np.corrcoef(slots[1:], slots[:-1])[0, 1]) < 0.03
        and abs(slots.mean() / 10**12 - 0.5) < 0.01
    )


def test_all_documents_round_trip(written):
    assert decode_shard_texts(*written) == Counter(text or "" for _, text in DOCUMENTS)


def test_index_locates_every_sequence(written):
    shard_dir, index = written
    shards = read_shard_bytes(shard_dir)
    assert sorted(row.slot for row in index) == list(
        range(sum(map(len, shards)) // 128)
    )
    assert len(shards) > 2 and {len(shard) for shard in shards[:-1]} == {400 * 128}
    assert all(
        (row.shard, row.byte_offset // 128) == divmod(row.slot, 400) for row in index
    )
    assert all(
        zlib.crc32(shards[row.shard][row.byte_offset :][:128]) == row.ids_crc32
        for row in index
    )
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        doc_id for doc_id, _ in DOCUMENTS
    }


def test_reading_resumes_at_any_slot(written):
    shard_dir, index = written
    all_sequences = [
        sequence.tolist() for sequence in read_sequences(shard_dir.as_uri())
    ]
    for slot in (1, 399, 400, 401, len(index) - 1, len(index), len(index) + 1):
        assert [
            sequence.tolist() for sequence in read_sequences(shard_dir.as_uri(), slot)
        ] == all_sequences[slot:]


def test_order_depends_only_on_seed_and_interrupted_run_can_be_retried(
    spark, written, tmp_path
):
    docs_df = create_documents_df(spark, DOCUMENTS[::-1]).repartition(2)
    (tmp_path / shard_filename(0)).write_bytes(b"left by a stopped run")
    write(docs_df, tmp_path, passes=1)
    assert read_shard_bytes(tmp_path) == read_shard_bytes(written[0])
    with pytest.raises(FileExistsError):
        write(docs_df, tmp_path)

    reseeded_index = write(
        docs_df, tmp_path / "epoch-2", replace(LAYOUT, seed=2)
    ).collect()
    assert read_shard_bytes(tmp_path / "epoch-2") != read_shard_bytes(tmp_path)
    assert Counter(row.ids_crc32 for row in reseeded_index) == Counter(
        row.ids_crc32 for row in written[1]
    )


def test_handles_empty_input(spark, tmp_path):
    assert (
        write(create_documents_df(spark, []), tmp_path).collect()
        == list(read_sequences(tmp_path.as_uri()))
        == []
    )


def test_query_writes_all_documents(spark, small_data, tmp_path):
    index = queries.training_shards(spark, small_data, str(tmp_path)).collect()
    assert decode_shard_texts(tmp_path, index) == Counter(
        row.text for row in read_documents(spark, small_data).collect()
    )
