"""Test the edit-distance similarity join against a brute-force pairwise comparison of lines."""

from __future__ import annotations

import random
from collections import Counter
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from sitelabels.llm import line_dedup, queries
from sitelabels.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    bigram_sketch,
    character_histogram,
    histogram_distance,
    is_within_edit_distance,
)
from sitelabels.llm.line_dedup import (
    LineDedupConfig,
    drop_duplicate_lines,
    report_duplicate_lines,
)
from sitelabels.sources import files
from sitelabels.sources.workspace import get_checkpoint_dir, stage
from tests.llm.support import (
    create_documents_df,
    deduplicate_and_sort,
    make_edge_case_documents,
    generate_text,
    uses_python_udf,
    split_words,
)
from tests.support.compare import get_executed_plan


def apply_random_edits(
    rng: random.Random, line: str, edits: int, alphabet: str = "abé😀"
) -> str:
    for _ in range(edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@lru_cache(maxsize=4096)
def is_within(one: str, other: str, edits: int) -> bool:
    if one == other or edits == 0 or abs(len(one) - len(other)) > edits:
        return one == other
    prefix_len = next(
        (pos for pos, (a, b) in enumerate(zip(one, other)) if a != b),
        min(len(one), len(other)),
    )
    return any(
        is_within(one[prefix_len + a :], other[prefix_len + b :], edits - 1)
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def is_near_duplicate(one: str, other: str, rules: LineDedupConfig) -> bool:
    words, other_words = one.split(), other.split()
    if (
        rules.min_near_words is not None
        and len(words) == len(other_words) >= rules.min_near_words
    ):
        if sum(a != b for a, b in zip(words, other_words)) <= 1:
            return True
    length_based_edits = min(len(one), len(other)) // rules.chars_per_edit
    return is_within(
        one, other, min(max(length_based_edits, rules.min_edits), rules.max_edits)
    )


def assert_matches_reference(docs_df, rules: LineDedupConfig) -> None:
    seen, expected = set(), {}
    for doc_id, text in deduplicate_and_sort(docs_df):
        lines, removed = ([] if text is None else text.split("\n")), []
        for line_no, line in enumerate(lines):
            candidates = (
                other
                for other in seen
                if min(len(line), len(other)) >= rules.min_near_chars
            )
            if split_words(line):
                if line in seen or any(
                    is_near_duplicate(line, other, rules) for other in candidates
                ):
                    removed.append(line_no)
                seen.add(line)
        deduplicated_text = text and "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        expected[doc_id, text] = (doc_id, len(lines), tuple(removed), deduplicated_text)
    actual = report_duplicate_lines(docs_df, rules).collect()
    assert Counter(
        (*row[:2], tuple(row.removed_lines), row.text) for row in actual
    ) == Counter(expected[row.doc_id, row.text] for row in docs_df.collect())


def generate_near_duplicate_documents(
    seed: int, lengths: tuple[int, ...], n_lines: int
) -> list[tuple[int, str]]:
    """Generate documents whose lines are each within a few edits of one of several original lines."""
    rng = random.Random(seed)
    originals = ["".join(rng.choices("abcdé ", k=length)) for length in lengths]
    lines = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 6))
        for _ in range(n_lines)
    ]
    return [(doc_id, "\n".join(lines[doc_id::40])) for doc_id in range(40)]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_join_finds_all_near_duplicates(spark, max_edits):
    documents = generate_near_duplicate_documents(
        max_edits, (3, 8, 15, 16, 20, 31, 33, 64, 80, 127, 256), 600
    )
    assert_matches_reference(
        create_documents_df(spark, documents),
        LineDedupConfig(max_edits, min_near_chars=2),
    )


def test_line_with_one_replaced_word_is_near_duplicate(spark):
    # The lines and their edits are synthetic.
    long_words = generate_text(random.Random(5), 140).split()
    short_words = "we go to the old mill by the sea at six today".split()

    def replace_words(words: list[str], *positions: int) -> str:
        return " ".join(
            f"incomprehensibilities{pos}" if pos in positions else word
            for pos, word in enumerate(words)
        )

    lines = [
        replace_words(long_words),
        replace_words(long_words, 70),
        replace_words(short_words),
        *(replace_words(short_words, pos) for pos in (0, 5, 6, 11)),
    ]
    lines += [
        replace_words(short_words, 2, 8),
        replace_words(short_words[:7]),
        replace_words(short_words[:7], 3),
    ]
    rows = report_duplicate_lines(
        create_documents_df(spark, enumerate(lines))
    ).collect()
    assert sorted(row.doc_id for row in rows if row.removed_lines) == [1, 3, 4, 5, 6]


def test_edit_threshold_scales_with_line_length(spark):
    rng, documents = random.Random(2), []
    for length, allowed_edits in (
        (20, 2),
        (59, 2),
        (60, 3),
        (159, 7),
        (198, 9),
        (255, 12),
        (280, 14),
        (919, 14),
    ):
        for edits in (allowed_edits, allowed_edits + 1):
            for is_insertion in (0, 1):
                line, positions = rng.choices("abcdefgé", k=length), rng.sample(
                    range(length), edits
                )
                variant = (
                    "😀" + is_insertion * char if pos in positions else char
                    for pos, char in enumerate(line)
                )
                pair = rng.sample(["".join(line), "".join(variant)], 2)
                documents.append(
                    (2 * len(documents) + (edits == allowed_edits), "\n".join(pair))
                )
    rows = report_duplicate_lines(create_documents_df(spark, documents)).collect()
    assert {row.doc_id: row.removed_lines for row in rows} == {
        doc_id: [1] * (doc_id % 2) for doc_id, _ in documents
    }


@pytest.mark.parametrize(
    "rules",
    [LineDedupConfig(), LineDedupConfig(3, 2, min_edits=3, min_near_words=None)],
)
def test_join_is_exact_at_length_class_boundaries(spark, rules):
    assert_matches_reference(
        create_documents_df(
            spark,
            generate_near_duplicate_documents(
                3, (3, 8, 15, 16, 20, 31, 33, 64, 80, 127, 256), 600
            ),
        ),
        rules,
    )


def test_large_near_duplicate_cluster_resolves_without_extra_segmentation_rounds(
    spark, monkeypatch
):
    rng, stage_calls = random.Random(4), []
    original = generate_text(rng, 60)
    documents = [
        (n, apply_random_edits(rng, original, 4 if n else 0)) for n in range(200)
    ]
    monkeypatch.setattr(
        line_dedup,
        "stage",
        lambda df, purpose: stage_calls.append(purpose) or stage(df, purpose),
    )
    rows = report_duplicate_lines(
        create_documents_df(spark, documents), LineDedupConfig(bucket_limit=20)
    ).collect()
    assert [row.doc_id for row in rows if not row.removed_lines] == [
        0
    ] and stage_calls.count("segments") == 2


@pytest.mark.parametrize(
    "rules",
    [LineDedupConfig(1, 1, bucket_limit=2), LineDedupConfig(2, 5, bucket_limit=12)],
)
def test_oversized_buckets_are_split_without_losing_matches(spark, rules):
    assert_matches_reference(
        create_documents_df(spark, generate_near_duplicate_documents(7, (12, 24), 200)),
        rules,
    )


def test_skewed_bucket_from_shared_template_is_split_in_one_round(spark, monkeypatch):
    rng, stage_calls = random.Random(3), []
    prefix = generate_text(rng, 30)
    suffix = generate_text(rng, 30)
    documents = [
        (n, f"{prefix} {''.join(rng.choices('0123456', k=6))} {suffix}")
        for n in range(300)
    ]
    monkeypatch.setattr(
        line_dedup,
        "stage",
        lambda df, purpose: stage_calls.append(purpose) or stage(df, purpose),
    )
    assert_matches_reference(
        create_documents_df(spark, documents), LineDedupConfig(bucket_limit=50)
    )
    assert stage_calls.count("segments") == 2


def test_handles_edge_case_rows_and_very_long_lines(spark):
    long_line = generate_text(random.Random(1), 40_000)
    near_variant = f"x{long_line[:-1]}"
    far_variant = f"xy{long_line[:99]}z{long_line[99:]}"
    assert_matches_reference(
        create_documents_df(
            spark,
            [
                *make_edge_case_documents(),
                (20, long_line),
                (21, f"{near_variant}\n\n{far_variant}\nYes\nYet\nYes"),
            ],
        ),
        LineDedupConfig(),
    )


def test_preserves_extra_columns_with_conflicting_names(spark):
    conflicting_columns = (
        "line",
        "line_no",
        "doc_key",
        "document",
        "copies",
        "remaining",
        "bucket",
    )
    documents = [
        (1, "Subscribe to our newsletter\nfirst"),
        (2, "second\nSubscribe to our newsletter!"),
        (3, None),
    ]
    docs_df = create_documents_df(spark, documents, conflicting_columns).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    deduplicated_df = drop_duplicate_lines(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and not uses_python_udf(
        deduplicated_df
    )
    extra_values = (None, *["mine"] * len(conflicting_columns))
    expected = [
        (*documents[0], *extra_values, 33),
        (2, "second", *extra_values, 6),
        (3, None, *extra_values, None),
    ]
    assert sorted(deduplicated_df.collect()) == expected


def test_handles_empty_input(spark):
    assert drop_duplicate_lines(create_documents_df(spark, [])).collect() == []


def test_query_output_has_no_duplicate_lines(spark, small_data):
    rows = queries.repeated_lines(spark, small_data).collect()
    retained_lines = [
        line for row in rows for line in row.text.split("\n") if split_words(line)
    ]
    assert (
        len(retained_lines) == len(set(retained_lines))
        and sum(row.n_removed for row in rows) > 0
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2, 4, 7, 14])
def test_bit_parallel_distance_matches_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    lines = (
        "".join(rng.choices("abé😀", k=rng.choice([0, 1, 3, 9, 30, 70])))
        for _ in range(1500)
    )
    rows = [
        (line, apply_random_edits(rng, line, rng.randint(0, 3 * max_edits + 2)))
        for line in lines
    ]
    pairs_df = spark.createDataFrame(rows, "a string, b string")
    a = F.col("a")
    b = F.col("b")
    distance = F.levenshtein("a", "b")
    assert (
        pairs_df.filter(
            ~is_within_edit_distance(a, b, max_edits).eqNullSafe(distance <= max_edits)
        ).collect()
        == []
    )
    hamming_distance = F.bit_count(bigram_sketch(a).bitwiseXOR(bigram_sketch(b)))
    assert pairs_df.filter(hamming_distance > SKETCH_BITS_PER_EDIT * distance).isEmpty()
    histograms_df = pairs_df.select(
        "*",
        F.explode(
            F.array(F.array(character_histogram(a), character_histogram(b)))
        ).alias("counts"),
    )
    count_difference = histogram_distance(
        F.col("counts")[0], F.col("counts")[1]
    ) + F.abs(F.length(a) - F.length(b))
    assert histograms_df.filter(
        ~(count_difference <= 2 * distance).eqNullSafe(True)
    ).isEmpty()


def test_probe_segments_are_generated_in_one_direction_only(spark):
    lines_df = spark.createDataFrame(
        [("x" * 300, b"x" * 300, 300)], "line string, codes binary, length int"
    )
    assert line_dedup._explode_line_segments(lines_df, LineDedupConfig()).count() == 64


def test_finds_shifted_variants_regardless_of_order(spark):
    # Synthetic groups of lines that share a middle substring at varying offsets from both ends.
    rng, lines = random.Random(6), []
    for _ in range(40):
        middle = "".join(rng.choices("abcdé日😀", k=36))
        for _ in range(14):
            prefix, suffix = (
                "".join(rng.choices("uvwxyz", k=rng.randint(2, 3))) for _ in range(2)
            )
            lines += [prefix + middle + suffix, prefix[1:] + middle + suffix[:-1]]
    rng.shuffle(lines)
    assert_matches_reference(
        create_documents_df(spark, enumerate(lines[:600])), LineDedupConfig()
    )


def test_segment_count_is_bounded_by_line_edit_threshold(spark):
    lines_df = spark.createDataFrame([(b"x" * 195, 195)], "codes binary, length int")
    segments = line_dedup._explode_line_segments(lines_df, LineDedupConfig()).collect()
    assert (sum(row.in_place for row in segments), len(segments)) == (10, 30)


def test_in_place_and_shifted_segments_are_shuffled_once(spark, monkeypatch):
    plans = []

    def capture_plan(df, purpose):
        df.collect()
        plans.append(get_executed_plan(df).partition("Initial Plan")[0])
        return df

    monkeypatch.setattr(line_dedup, "stage", capture_plan)
    lines_df = spark.range(50).selectExpr(
        "id AS digest_1", "binary(sha2(string(id), 512)) AS codes", "128 AS length"
    )
    line_dedup._find_candidate_buckets(stage(lines_df, "coded"), LineDedupConfig())
    assert [plan.count("- Exchange") for plan in plans] == [2, 2, 2]


def test_intermediate_files_are_deleted_before_documents_are_rewritten(spark):
    pattern = f"{get_checkpoint_dir(spark)}/lines-*"
    names_before = files.list_matching_names(spark, pattern)
    documents = [
        (1, "Subscribe to our newsletter"),
        (2, "second\nSubscribe to our newsletter!"),
    ]
    deduplicated_df = drop_duplicate_lines(create_documents_df(spark, documents))
    assert files.list_matching_names(spark, pattern) == names_before
    assert all("/copies-" in file for file in deduplicated_df.inputFiles())
    assert sorted(row.text for row in deduplicated_df.collect()) == [
        "Subscribe to our newsletter",
        "second",
    ]


def test_edit_distance_compares_long_lines_without_split(spark):
    # Synthetic lines with edits throughout, including byte order marks and null characters.
    rng = random.Random(8)
    alphabet = "ab\ufeff\x00日😀"
    lines = (
        "".join(rng.choices(alphabet, k=rng.choice([15, 16, 17, 32, 160, 401])))
        for _ in range(1500)
    )
    rows = [
        (
            line,
            apply_random_edits(rng, line, rng.randint(0, 20), alphabet),
            rng.randint(0, 14),
        )
        for line in lines
    ]
    pairs_df = spark.createDataFrame(rows, "a string, b string, allowed int")
    is_close = is_within_edit_distance(F.col("a"), F.col("b"), 14, F.col("allowed"))
    mismatches_df = pairs_df.filter(
        ~is_close.eqNullSafe(F.levenshtein("a", "b") <= F.col("allowed"))
    )
    assert mismatches_df.collect() == []
    assert "split(" not in get_executed_plan(mismatches_df)


def test_small_buckets_are_verified_once(spark, monkeypatch):
    staged_dfs = {}

    def capture_stage(df, purpose):
        staged_dfs[purpose] = stage(df, purpose)
        return staged_dfs[purpose]

    monkeypatch.setattr(line_dedup, "stage", capture_stage)
    # Synthetic variants of one line, only some of which are near-duplicates of it.
    original = generate_text(random.Random(9), 60)
    documents = [(n, original + str(n) * 4 * n) for n in range(8)]
    assert_matches_reference(create_documents_df(spark, documents), LineDedupConfig())
    assert staged_dfs["settled"].isEmpty() and not staged_dfs["unsettled"].isEmpty()


def test_character_histogram_is_computed_without_split(spark):
    # Synthetic texts with characters of every UTF-8 byte length, plus control characters.
    texts = ["", "aAa\x00\x00 ", "é日😀\ufeff" * 3, "".join(map(chr, range(3000)))]
    histograms_df = create_documents_df(spark, enumerate(texts)).select(
        "text", character_histogram(F.col("text"))
    )
    expected = {
        text: [sum(ord(char) % 32 == bucket for char in text) for bucket in range(32)]
        for text in texts
    }
    assert dict(histograms_df.collect()) == expected
    assert "split(" not in get_executed_plan(histograms_df)
