"""Test PII detection and masking against reference regexes. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from sitelabels.llm import queries
from sitelabels.llm.documents import read_documents
from sitelabels.llm.pii import find_personal_data, mask_personal_data
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    uses_python_udf,
)


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_card(match: str) -> bool:
    digits = extract_digits(match)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = (
        (kind, match)
        for kind, rule in REFERENCE_RULES.items()
        for match in re.finditer(rule[0], text or "")
    )
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_RULES[kind][1](match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def found(spark, texts) -> list[list[tuple]]:
    rows = find_personal_data(create_documents_df(spark, enumerate(texts))).collect()
    return [
        [(span.kind, span.start, span.end, span.score) for span in row.pii_spans]
        for row in rows
    ]


def test_spans_match_reference_on_random_text(spark):
    rng = random.Random(1)
    fragments = [*"@@..+- ()😀a\n", "b.c", "0", "007", "255", "256", "1.2."]
    fragments += ["4111 1111 ", "11111111", "+49 30", "order "]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(3000)
    ] + ["a@b.c_d@e.f"]
    actual = [
        [span[:3] for span in spans if span[0] in REFERENCE_RULES]
        for spans in found(spark, texts)
    ]
    assert actual == list(map(plain_spans, texts))
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_RULES)


def test_validates_checksums_and_adjusts_score_by_context(spark):
    expected = {
        "4111 1111 1111 1111": [("card", 0, 19, 80)],
        "Card 4111 1111 1111 1111": [("card", 5, 24, 100)],
        "4111 1111 1111 1111 is the order": [("card", 0, 19, 60)],
        "Card 4111 1111 1111 1112": [],
        "GB82 WEST 1234 5698 7654 32": [("iban", 0, 27, 80)],
        "GB83 WEST 1234 5698 7654 32": [],
        "SSN: 219-09-9999": [("ssn", 5, 16, 70)],
        "219-09-9999": [],
        "SSN: 666-09-9999": [],
        f"SSN{'.' * 40} 219-09-9999": [],
        "routing 123456780": [("routing", 8, 17, 60)],
        "routing 123456781": [],
        "Teléfono (202) 555-0143": [("local_phone", 9, 23, 60)],
        "call +1 (202) 555-0143": [("phone", 5, 22, 100)],
    }
    assert dict(zip(expected, found(spark, expected))) == expected


def test_detects_adjacent_numbers_separately(spark):
    texts = ["+1 (202) 555-0143 4111111111111111", "4111-1111-1111-1111 192.0.2.1"]
    assert [[span[:3] for span in spans] for spans in found(spark, texts)] == [
        [("phone_number", 0, 17), ("card_number", 18, 34)],
        [("card_number", 0, 19), ("ip", 20, 29)],
    ]


def test_context_keyword_applies_across_adjacent_match(spark):
    # These numbers are synthetic.
    expected = {
        "call 202-555-0143 or 202-555-0199": "call [LOCAL_PHONE] or [LOCAL_PHONE]",
        "219-09-9999 and 219-09-9998 (SSN)": "[SSN] and [SSN] (SSN)",
        "routing 123456780, 123456780": "routing [ROUTING], [ROUTING]",
        "202-555-0143 or 202-555-0199": "202-555-0143 or 202-555-0199",
    }
    masked_rows = mask_personal_data(
        create_documents_df(spark, enumerate(expected))
    ).collect()
    assert [row.text for row in masked_rows] == list(expected.values())


def test_context_window_size_is_independent_of_offset(spark):
    expected = {}
    for prefix_length in (0, *range(200, 260)):
        for gap_length in (36, 37):
            for parts in (("call", "202-555-0143"), ("202-555-0143", "call")):
                expected["😀" * prefix_length + ("." * gap_length).join(parts)] = int(
                    gap_length == 36
                )
    assert list(map(len, found(spark, expected))) == list(expected.values())


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "a" * 500_000 + "1",
        "7" * 500_000,
        "x@y" + ".z" * 200_000,
        "é\n😀 10.0.0.1" * 30_000,
    ]
    assert list(map(len, found(spark, texts))) == [0, 0, 1, 30_000]
    assert (
        mask_personal_data(create_documents_df(spark, [(1, texts[3])])).first().text
        == "é\n😀 [IP]" * 30_000
    )


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    pii_document = (6, "😀 ann@example.org, +4 111 1111 1117 or 1.2.3.4@example.org.")
    docs_df = create_documents_df(
        spark,
        [*make_edge_case_documents(), pii_document, pii_document],
        ["pii_spans", "kind"],
    )
    masked_df = mask_personal_data(docs_df)
    assert masked_df.dtypes == docs_df.dtypes and not uses_python_udf(masked_df)
    assert [row[:2] for row in masked_df.collect()] == [
        *make_edge_case_documents(),
        *[(6, "😀 [EMAIL], [PHONE] or [EMAIL].")] * 2,
    ]
    assert [len(row.pii_spans) for row in find_personal_data(docs_df).collect()] == [
        0
    ] * len(make_edge_case_documents()) + [5, 5]


@pytest.mark.parametrize("operator", [find_personal_data, mask_personal_data])
def test_handles_empty_input(spark, operator):
    assert operator(create_documents_df(spark, [])).collect() == []


def test_query_returns_span_counts_and_digests(spark, medium_data):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = plain_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    texts = dict(read_documents(spark, medium_data).select("doc_id", "text").collect())
    rows = queries.personal_data_spans(spark, medium_data).collect()
    assert {row[:-1] for row in rows} == {
        build_expected_row(*document) for document in texts.items()
    }
    for row in rows:
        spans = [
            (kind, int(start), int(end))
            for kind, start, end in re.findall(r"(\w+):(\d+):(\d+)", row.spans)
        ]
        assert [span for span in spans if span[0] in REFERENCE_RULES] == plain_spans(
            texts[row.doc_id]
        )
        contiguous_card_spans = {
            match.span()
            for match in re.finditer(r"\b\d{16}\b", texts[row.doc_id])
            if is_card(match[0])
        }
        extra_spans = {span[1:] for span in spans if span[0] not in REFERENCE_RULES}
        assert extra_spans == contiguous_card_spans - {
            span[1:] for span in spans if span[0] == "card"
        }
