"""Test Order MinHash against a reference implementation, and its sensitivity to edits, order and repetition."""

from __future__ import annotations

import random
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from sitelabels.llm.order_minhash import (
    fingerprint_documents,
    fingerprint_similarity,
    order_minhash,
    to_hex,
)
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    uses_python_udf,
    split_words,
)


def hash_high_bits(*parts: bytes) -> int:
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, value)
    return (value >> 30 << 30) - (value >> 63 << 64)


def reference_minhash_tuples(
    text: str, k: int, tuple_size: int, n_tuples: int
) -> list[list[int]]:
    """Return, for each permutation, the hashes of the lowest-ranked (k-mer, occurrence) pairs' k-mers in text order."""
    words = [word.encode() for word in split_words(text)]
    kmers = [
        hash_high_bits(*words[max(end - k, 0) : end])
        for end in range(1, len(words) + k)
    ]
    occurrence_counts = Counter()
    occurrence_hashes = []
    for kmer in kmers:
        occurrence_hashes.append(
            hash_high_bits(
                kmer.to_bytes(8, "little", signed=True),
                occurrence_counts[kmer].to_bytes(4, "little"),
            )
        )
        occurrence_counts[kmer] += 1
    rotations = [(i << 64) // n_tuples - (1 << 63) for i in range(n_tuples)]
    rankings = (
        sorted(
            range(len(kmers)),
            key=lambda pos: (occurrence_hashes[pos] - rotation) % 2**64,
        )
        for rotation in rotations
    )
    return [
        [kmers[pos] for pos in sorted(positions[:tuple_size])] for positions in rankings
    ]


def compute_similarities(spark, pairs, **options) -> list[float]:
    left, right = (order_minhash(F.col(name), tuples=256, **options) for name in "ab")
    return [
        row[0]
        for row in spark.createDataFrame(pairs, "a string, b string")
        .select(fingerprint_similarity(left, right))
        .collect()
    ]


def test_each_tuple_holds_lowest_ranked_kmers_in_text_order(spark):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["to", "be", "ör"], k=length))
        for length in (2, 3, 4, 7, 8, 9, 64, 500)
    ]
    reference_rows = [
        (text, reference_minhash_tuples(text, 2, 3, 16)) for text in texts
    ]
    reference_df = spark.createDataFrame(
        reference_rows, "text string, plain array<array<long>>"
    )
    expected = F.transform("plain", lambda kmer_hashes: F.hash(kmer_hashes))
    assert reference_df.filter(
        order_minhash(F.col("text"), 2, 3, 16) == expected
    ).count() == len(texts)


def test_similarity_decreases_as_edit_rate_increases(spark):
    rng = random.Random(2)
    words = generate_text(rng, 2000).split()
    edit_rates = (0, 0.01, 0.05, 0.2, 1)
    variants = [
        [f"new{n}" if rng.random() < rate else w for n, w in enumerate(words)]
        for rate in edit_rates
    ]
    similarities = compute_similarities(
        spark, [(" ".join(words), " ".join(variant)) for variant in variants]
    )
    assert similarities == sorted(set(similarities), reverse=True) and (
        similarities[0],
        similarities[-1],
    ) == (1, 0)


def test_order_and_repetition_affect_similarity_for_identical_kmer_sets(spark):
    words = [f"w{n}" for n in range(2000)]
    variants = (words[::-1], words[1000:] + words[:1000], words * 4)
    reversed_score, swapped_score, repeated_score = compute_similarities(
        spark,
        [(" ".join(words), " ".join(variant)) for variant in variants],
        kmer_words=1,
    )
    assert reversed_score == 0 and 0.4 < swapped_score < 0.6 and repeated_score < 0.15


def test_handles_edge_case_rows_long_texts_and_column_name_conflicts(spark):
    documents = [
        *make_edge_case_documents(),
        (9, generate_text(random.Random(3), 100_000)),
        (10, "la " * 50_000),
        (11, "x" * 500_000),
    ]
    fingerprints_df = fingerprint_documents(
        create_documents_df(spark, documents, ["fingerprint", "words"])
    )
    rows = fingerprints_df.select(
        "doc_id", "text", "words", to_hex(F.col("fingerprint")).alias("digits")
    ).collect()
    assert [row[:3] for row in rows] == [
        (*document, "mine") for document in documents
    ] and not uses_python_udf(fingerprints_df)
    assert {len(row.digits) for row in rows} == {512}
    distinct_texts = {tuple(split_words(text)) for _, text in documents}
    assert len({(tuple(split_words(row.text)), row.digits) for row in rows}) == len(
        distinct_texts
    )
    assert len({row.digits for row in rows}) == len(distinct_texts)


def test_handles_empty_input(spark):
    assert fingerprint_documents(create_documents_df(spark, [])).collect() == []
