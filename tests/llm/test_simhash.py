"""Test SimHash near-duplicate clustering against a brute-force pairwise comparison of fingerprints."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from sitelabels.llm import queries
from sitelabels.llm.documents import read_documents
from sitelabels.llm.hamming_index import find_spanning_edges
from sitelabels.llm.simhash import drop_near_duplicates, group_near_duplicates
from sitelabels.operators.components import contract_stars
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    split_words,
)

ALL_BITS = 2**64 - 1


def reference_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingle_starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(fingerprints: set[int], max_distance: int) -> list[set[int]]:
    clusters = []
    for value in fingerprints:
        matching_clusters = [
            c
            for c in clusters
            if any(
                ((value ^ other) & ALL_BITS).bit_count() <= max_distance for other in c
            )
        ]
        clusters = [
            cluster for cluster in clusters if cluster not in matching_clusters
        ] + [{value}.union(*matching_clusters)]
    return clusters


def expected_rows(documents) -> Counter:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in documents]
    expected = Counter()
    for cluster in reference_clusters({value for _, value in doc_fingerprints}, 3):
        members = [
            (doc_id, value) for doc_id, value in doc_fingerprints if value in cluster
        ]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected.update((*member, component_id) for member in members)
    return expected


def test_handles_edge_cases_long_texts_and_conflicting_columns(spark):
    long_text = generate_text(random.Random(1), 60_000)
    documents = [
        *make_edge_case_documents(),
        (30, long_text),
        (31, long_text.upper()),
        (29, f"{long_text} and so on"),
        (32, "two words"),
    ]
    rows = group_near_duplicates(
        create_documents_df(
            spark, documents, ["fingerprint", "component_id", "first", "root"]
        )
    ).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint & ALL_BITS, row.component_id) for row in rows
    )
    assert actual == expected_rows(documents)


def test_query_matches_reference(spark, small_data):
    documents = read_documents(spark, small_data).select("doc_id", "text").collect()
    expected = {
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected_rows(documents)
    }
    assert (
        set(map(tuple, queries.near_duplicate_groups(spark, small_data).collect()))
        == expected
    )


@pytest.mark.parametrize(
    ("max_distance", "cell_limit"), [(0, 100), (3, 1000), (3, 6), (4, 1000)]
)
def test_hamming_index_preserves_connected_components(
    spark, many_tasks, max_distance, cell_limit
):
    rng = random.Random(max_distance)
    values = [
        0,
        ALL_BITS,
        *(rng.getrandbits(64) for _ in range(10)),
        *(rng.getrandbits(14) << 20 for _ in range(30)),
    ]
    for _ in range(300):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    signed_values = {value - (value >> 63 << 64) for value in values}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint long"
    )
    components_df = contract_stars(
        find_spanning_edges(fingerprints_df, max_distance, cell_limit)
    )
    clusters = reference_clusters(signed_values, max_distance)
    assert dict(components_df.collect()) == {
        value: min(cluster)
        for cluster in clusters
        for value in cluster
        if value != min(cluster)
    }


def test_keeps_one_unmodified_row_per_cluster(spark):
    rng = random.Random(2)
    duplicate_text, unique_text, null_id_text = (
        generate_text(rng, 80) for _ in range(3)
    )
    expected = [(3, duplicate_text), (3, unique_text), (None, null_id_text), (7, None)]
    documents = [
        (5, duplicate_text),
        (3, duplicate_text),
        (None, duplicate_text),
        (8, ""),
        *expected,
    ]
    docs_df = create_documents_df(
        spark, documents, ["doc_key", "copy", "tie_break", "document"]
    ).withColumn("tags", F.create_map())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
