"""Test bin packing against exhaustive search and item-by-item best fit, and chunking against the tokenizers library."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sitelabels.llm import queries
from sitelabels.llm.bin_packing import (
    BinGroup,
    best_fit_decreasing,
    pack_histogram,
    reduce_by_dominance,
)
from sitelabels.llm.documents import read_documents
from sitelabels.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from sitelabels.llm.pretokenize import resolve_tokenizer_path
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)


def get_bin_loads(plan: list[BinGroup]) -> list[int]:
    return sorted(
        sum(size * count_per_bin for size, count_per_bin in group.contents)
        for group in plan
        for _ in range(group.count)
    )


def count_packed_items(plan: list[BinGroup]) -> Counter:
    return sum(
        (
            Counter({size: count_per_bin * group.count})
            for group in plan
            for size, count_per_bin in group.contents
        ),
        Counter(),
    )


def find_min_bin_count(items: list[int], capacity: int) -> int:
    @cache
    def search(n_placed: int, loads: tuple[int, ...]) -> int:
        if n_placed == len(items):
            return len(loads)
        candidates = (
            (*loads[:i], load + items[n_placed], *loads[i + 1 :])
            for i, load in enumerate((*loads, 0))
        )
        return min(
            search(n_placed + 1, tuple(sorted(candidate)))
            for candidate in candidates
            if max(candidate) <= capacity
        )

    return search(0, ())


def reference_chunks(documents, tokenizer_path: str, capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    chunks = Counter()
    tokenizer.encode_special_tokens = True
    for doc_id, text in documents:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = range(len(ids), 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            chunks[
                doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end])
            ] += 1
    return chunks


def count_gapless_sequences(rows, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


@settings(deadline=None, max_examples=400)
@given(st.lists(st.integers(3, 20), max_size=8))
def test_dominance_reduction_preserves_optimal_bin_count(items):
    fixed, remaining = reduce_by_dominance(Counter(items), 30)
    assert (
        count_packed_items(fixed) + Counter(remaining) == Counter(items)
        and max(get_bin_loads(fixed), default=0) <= 30
    )
    assert len(get_bin_loads(fixed)) + find_min_bin_count(
        list(Counter(remaining).elements()), 30
    ) == find_min_bin_count(items, 30)


def test_dominant_singles_pairs_and_triples_are_packed_in_bulk():
    fixed, remaining = reduce_by_dominance(
        {95: 3, 70: 10**9, 30: 10**9, 40: 5, 33: 5, 26: 5}, 100
    )
    assert fixed == [
        (((95, 1),), 3),
        (((70, 1), (30, 1)), 10**9),
        (((40, 1), (33, 1), (26, 1)), 5),
    ]
    assert remaining == {}


@given(st.lists(st.integers(1, 30), max_size=80))
def test_bulk_best_fit_matches_item_by_item_best_fit(items):
    loads = []
    for item in sorted(items, reverse=True):
        best_fit_load = max((load for load in loads if load + item <= 30), default=0)
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + item)
    assert get_bin_loads(best_fit_decreasing(Counter(items), 30)) == sorted(loads)
    assert count_packed_items(pack_histogram(Counter(items), 30)) == Counter(items)


@pytest.mark.parametrize("tokenizer", [queries.TRAINING_TOKENIZER, "word_bpe_49k.json"])
def test_handles_edge_case_rows_long_texts_and_column_name_conflicts(
    spark, many_tasks, tokenizer
):
    rng = random.Random(1)
    edge_case_text = "".join(
        rng.choices("ast'rel1.,- \n\t\x00\x1c\x85\xa0\u2003\u3000éàß😀", k=5000)
    )
    documents = [
        *make_edge_case_documents(),
        (9, generate_text(rng, 50_000)),
        (10, "a <|endoftext|> b"),
        (11, edge_case_text),
    ]
    docs_df = create_documents_df(spark, documents, ["ids", "piece", "length", "end"])
    chunks_df = tokenize_and_split(
        docs_df, resolve_tokenizer_path(tokenizer), 256
    ).withColumns({"row_id": F.lit(1), "offset": F.lit(-1)})
    packed_df = pack_pieces(chunks_df, 256).cache()
    rows = packed_df.select(*queries.PLACEMENT_COLUMNS, "token_ids").collect()
    assert Counter(row[:5] for row in rows) == reference_chunks(
        documents, resolve_tokenizer_path(tokenizer), 256
    )

    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_gapless_sequences(rows, 256)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.token_ids)
        for row in rows
    )


def test_handles_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_and_split(
                create_documents_df(spark, []),
                resolve_tokenizer_path(queries.TRAINING_TOKENIZER),
            )
        ).collect()
        == []
    )


def test_packed_layout_is_near_optimal_and_independent_of_partitioning(
    spark, medium_data
):
    docs_df = read_documents(spark, medium_data)
    tokenizer_path = resolve_tokenizer_path(queries.TRAINING_TOKENIZER)
    rows = queries.packed_layout(spark, medium_data).collect()
    assert Counter(row[:5] for row in rows) == reference_chunks(
        docs_df.select("doc_id", "text").collect(), tokenizer_path, 2048
    )
    assert (
        count_gapless_sequences(rows, 2048)
        <= 1.005 * sum(row.length for row in rows) / 2048
    )
    repacked_df = pack_pieces(
        tokenize_and_split(docs_df.repartition(3), tokenizer_path)
    ).select(*queries.PLACEMENT_COLUMNS)
    assert set(repacked_df.collect()) == set(rows)
