"""Test word- and byte-level exact substring deduplication against a brute-force sliding-window search."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitelabels.llm import queries, repeats
from sitelabels.llm.arrays import sizes_to_offsets
from sitelabels.llm.documents import read_documents
from sitelabels.llm.repeats import PartitionSizes
from sitelabels.llm.substring_dedup import find_long_factors, remove_repeated_passages
from sitelabels.llm.suffix_dedup import (
    longest_previous_factors,
    remove_repeated_bytes,
    build_suffix_array,
)
from sitelabels.llm.units import ByteUnits
from tests.llm.support import (
    create_documents_df,
    deduplicate_and_sort,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
    split_words,
)

CONFLICTING_COLUMNS = ("block", "doc_key", "home", "n_removed", "spans", "start")


def mask_to_spans(mask: list[bool]) -> tuple:
    runs = (
        list(run)
        for is_masked, run in groupby(range(len(mask)), mask.__getitem__)
        if is_masked
    )
    return tuple((run[0], run[-1] + 1) for run in runs)


def expected_word_dedup_rows(docs_df, window_size: int) -> Counter:
    seen, results = set(), {}
    for doc_id, text in deduplicate_and_sort(docs_df):
        words = split_words(text)
        mask = [False] * len(words)
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                mask[start : start + window_size] = [True] * window_size
            seen.add(ngram)
        kept_words = tuple(
            word for word, is_masked in zip(words, mask) if not is_masked
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            sum(mask),
            mask_to_spans(mask),
            kept_words,
        )
    return Counter(results[row.doc_id, row.text] for row in docs_df.collect())


def expected_byte_dedup_rows(docs_df, window_size: int) -> Counter:
    first_doc_by_window, results = {}, {}
    for doc_id, text in deduplicate_and_sort(docs_df):
        data = (text or "").encode()
        mask = [False] * len(data)
        for start in range(len(data) - window_size + 1):
            if (
                first_doc_by_window.setdefault(
                    data[start : start + window_size], doc_id
                )
                != doc_id
            ):
                mask[start : start + window_size] = [True] * window_size
        kept_bytes = bytes(byte for byte, is_masked in zip(data, mask) if not is_masked)
        results[doc_id, text] = (
            doc_id,
            len(data),
            sum(mask),
            mask_to_spans(mask),
            kept_bytes,
        )
    return Counter(results[row.doc_id, row.text] for row in docs_df.collect())


def assert_matches_reference(
    docs_df, n_words: int, n_bytes: int, sizes: PartitionSizes = PartitionSizes()
) -> None:
    word_dedup_rows = remove_repeated_passages(docs_df, n_words, sizes).collect()
    actual = Counter(
        (*row[:3], tuple(map(tuple, row.spans)), tuple(split_words(row.text)))
        for row in word_dedup_rows
    )
    assert actual == expected_word_dedup_rows(docs_df, n_words)
    byte_dedup_rows = remove_repeated_bytes(docs_df, n_bytes, sizes).collect()
    actual = Counter(
        (*row[:3], tuple(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in byte_dedup_rows
    )
    assert actual == expected_byte_dedup_rows(docs_df, n_bytes)


def generate_overlapping_documents(seed: int) -> list[tuple[int, str]]:
    """Generate documents from fragments of a few shared passages; about a third contain the same full passage."""
    rng = random.Random(seed)
    passages = [generate_text(rng, 80) for _ in range(4)]

    def make_fragment() -> str:
        start = rng.randrange(300)
        return rng.choice(
            [
                generate_text(rng, 10),
                "la " * rng.randrange(60),
                rng.choice(passages)[start : start + 250],
            ]
        )

    return [
        (
            n,
            f"{make_fragment()}\n{passages[0] if n % 3 == 0 else make_fragment()} {make_fragment()}",
        )
        for n in rng.sample(range(900), 90)
    ]


def test_handles_edge_cases_and_conflicting_columns(spark):
    assert_matches_reference(
        create_documents_df(spark, make_edge_case_documents(), CONFLICTING_COLUMNS),
        20,
        50,
    )


def test_handles_salted_anchors_and_buckets_spanning_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    assert_matches_reference(
        create_documents_df(spark, generate_overlapping_documents(1)),
        6,
        21,
        PartitionSizes(block_bytes=5_000, page_windows=2, home_copies=3),
    )


def test_salted_bucket_emits_unresolved_windows_as_contiguous_runs():
    text = generate_text(random.Random(3), 600).encode()
    search = repeats.RepeatSearch(
        ByteUnits, 50, False, lambda units, _: np.zeros(units.bounds[-1], bool)
    )
    steps = repeats._ExecutorSteps(search, PartitionSizes(home_copies=1), 1)
    block = pa.table(
        {
            "doc_order": [1, 2],
            "doc_key": [1, 2],
            "text": [text] * 2,
            "block": pa.array([0, 0], "int32"),
        }
    )
    passages = steps.cut_passages(
        block, steps.assign_homes(steps.list_anchors(block))
    ).sort_by("home")
    emitted_rows = pa.Table.from_batches(
        steps.search_homes(iter(passages.to_batches()))
    ).to_pylist()
    windows = [
        (row["doc_key"], row["start"] + offset)
        for row in emitted_rows
        for offset in range(len(row["content"]) - 49)
    ]
    assert sorted(windows) == [
        (doc_key, start) for doc_key in (1, 2) for start in range(len(text) - 49)
    ]
    assert 8 * len(emitted_rows) < len(windows)


def test_handles_skewed_passage_frequencies(spark):
    rng = random.Random(4)
    hot_passage = generate_text(rng, 20)
    skewed_documents = [
        (1000 + n, f"{generate_text(rng, 2)} {hot_passage} {generate_text(rng, 2)}")
        for n in range(300)
    ]
    assert_matches_reference(
        create_documents_df(
            spark, [*generate_overlapping_documents(2), *skewed_documents]
        ),
        6,
        21,
        PartitionSizes(page_windows=2, home_copies=2),
    )


def test_handles_window_size_of_one(spark):
    assert_matches_reference(
        create_documents_df(spark, make_edge_case_documents()),
        1,
        1,
        PartitionSizes(home_copies=2),
    )


def test_handles_long_and_periodic_texts(spark):
    long_text = generate_text(random.Random(2), 200_000)
    documents = [
        (1, "a" * 60_000),
        (2, long_text),
        (3, long_text[700_000:900_000] + "a" * 70),
        (4, "to be " * 20_000),
    ]
    assert_matches_reference(create_documents_df(spark, documents), 20, 50)


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_handles_empty_input(spark, remove):
    assert remove(create_documents_df(spark, [])).collect() == []


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = create_documents_df(
        spark, [(1, "a b c"), (2, "Title\n\na  b\tc\nlast line")]
    )
    assert (
        remove_repeated_passages(docs_df, 3).filter("doc_id = 2").first().text
        == "Title\n\nlast line"
    )


def test_queries_hash_remaining_text_and_shuffle_text_once(spark, small_data):
    docs_df = read_documents(spark, small_data)
    assert set(map(tuple, queries.repeated_passages(spark, small_data).collect())) == {
        (*counts, hashlib.sha256(" ".join(kept_words).encode()).hexdigest())
        for *counts, _, kept_words in expected_word_dedup_rows(docs_df, 20)
    }
    byte_dedup_df = queries.repeated_bytes(spark, small_data)
    assert set(map(tuple, byte_dedup_df.collect())) == {
        (*counts, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for *counts, spans, kept_bytes in expected_byte_dedup_rows(docs_df, 50)
    }
    assert get_executed_plan(byte_dedup_df).count("ReusedExchange") == 2


def test_finds_repeat_across_factor_boundary():
    passages = [[1, 2, 3, 4], [3, 4, 5], [1, 2, 3, 4, 5]]
    factors = find_long_factors(
        np.concatenate(passages), sizes_to_offsets(list(map(len, passages))), 3
    )
    assert list(factors) == [(7, 0, 4), (9, 4, 3)]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_and_lcp_arrays_match_reference(symbols):
    symbols = [*symbols, 3]
    suffix_array, lcp_array = build_suffix_array(np.array(symbols, np.int32))
    assert list(suffix_array) == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    assert list(lcp_array) == [
        len(os.path.commonprefix([symbols[a:], symbols[b:]]))
        for a, b in pairwise(suffix_array)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.text("ab", max_size=14)), min_size=1, max_size=6
    )
)
def test_longest_previous_factors(passages):
    def compute_expected_length(position: int, suffix: str) -> int:
        earlier_texts = [
            text for other_position, text in passages if other_position < position
        ]
        return max(
            (
                n
                for n in range(len(suffix) + 1)
                if any(suffix[:n] in text for text in earlier_texts)
            ),
            default=0,
        )

    positions, texts = zip(*passages)
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    actual = longest_previous_factors(
        data, sizes_to_offsets(list(map(len, texts))), np.array(positions)
    )
    assert list(actual) == [
        compute_expected_length(position, text[offset:])
        for position, text in passages
        for offset in range(len(text))
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.text("ab", max_size=30)), min_size=1, max_size=6
    ),
    st.integers(1, 12),
)
def test_depth_limit_only_affects_longer_factors(passages, depth):
    positions, texts = zip(*passages)
    corpus = (
        np.frombuffer("".join(texts).encode(), np.uint8),
        sizes_to_offsets(list(map(len, texts))),
        np.array(positions),
    )
    unbounded = longest_previous_factors(*corpus)
    bounded = longest_previous_factors(*corpus, depth=depth)
    assert list(np.minimum(bounded, depth)) == list(np.minimum(unbounded, depth))
