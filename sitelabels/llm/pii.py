"""Detect and mask personally identifiable information (PII), using only built-in Spark expressions.

A regex finds candidate spans, a validator checks them, and nearby context words raise or lower their score. The
patterns are possessive and match only from the start of a run of their characters, so they run in linear time.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelabels.llm.documents import update_char_count, text_or_empty
from sitelabels.llm.expressions import let, prefix_scan

MIN_SCORE = 50
CONTEXT_CHARS = 40
CONTEXT_BONUS = 30
NEGATIVE_CONTEXT_PENALTY = 20
_CHUNK_CHARS = 256
# Context words suggesting that a nearby number or address is not PII.
NEGATIVE_CONTEXT = (
    "example",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of PII.

    Attributes:
        confirm: Validator for a regex match. Invalid matches are dropped, and their substrings are not retried.
        score: Base confidence in a valid match, out of 100, before context adjustments.
        context: Lowercase words that raise the score when they appear near a match.
        trigger: Short prefilter pattern that every match contains. Texts without any trigger are skipped.
        is_fallback: Whether to drop a span that is already covered by an earlier one.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: int
    context: tuple[str, ...]
    trigger: str = "[0-9]"
    is_fallback: bool = False


def passes_luhn(digits: Column) -> Column:
    def add_digit(acc: Column, position: Column) -> Column:
        digit = F.ascii(F.substring(digits, -position, 1)) - ord("0")
        return acc + F.when(position % 2 == 1, digit).when(
            digit < 5, 2 * digit
        ).otherwise(2 * digit - 9)

    return (
        F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit) % 10
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Validate the ISO 7064 mod-97 checksum.

    With the first four characters moved to the end and letters mapped to 10-35, the remainder must be 1.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            remainder * F.when(character < "A", 10).otherwise(100)
            + F.conv(character, 36, 10).cast("int")
        ) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _strip_separators(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9A-Z]", "")


def _is_card(match: Column) -> Column:
    return let(
        _strip_separators(match),
        lambda digits: F.length(digits).between(12, 19) & passes_luhn(digits),
    )


def _is_iban(match: Column) -> Column:
    return let(
        _strip_separators(match),
        lambda account: F.length(account).between(15, 34) & passes_mod_97(account),
    )


def _is_ip_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_phone(match: Column) -> Column:
    return F.length(_strip_separators(match)).between(9, 15)


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


def _is_routing_number(match: Column) -> Column:
    weighted_digits = (
        weight * F.substring(match, position, 1).cast("int")
        for position, weight in enumerate((3, 7, 1) * 3, 1)
    )
    return sum(weighted_digits) % 10 == 0


_CARD_CONTEXT = ("card", "carte", "credit", "debit", "karte", "tarjeta", "visa")
_PHONE_CONTEXT = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)

# A base score of at least MIN_SCORE + NEGATIVE_CONTEXT_PENALTY passes in any context; below MIN_SCORE needs a context word.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirm=lambda match: F.lit(True),
        score=90,
        context=("contact", "correo", "courriel", "email", "mail"),
        trigger="@",
    ),
    Recognizer(
        kind="ip",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        confirm=_is_ip_address,
        score=70,
        context=("address", "client", "host", "ip", "server"),
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        confirm=_is_card,
        score=80,
        context=_CARD_CONTEXT,
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        confirm=_is_phone,
        score=70,
        context=_PHONE_CONTEXT,
    ),
    Recognizer(
        kind="iban",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:\x20?[0-9A-Z]{4}){2,7}(?:\x20?[0-9A-Z]{1,3})?\b",
        confirm=_is_iban,
        score=80,
        context=("account", "bank", "compte", "cuenta", "iban", "konto"),
    ),
    Recognizer(
        kind="ssn",
        pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        confirm=_is_social_security_number,
        score=40,
        context=("social security", "ssn", "taxpayer"),
    ),
    Recognizer(
        kind="routing",
        pattern=r"\b[0-9]{9}\b",
        confirm=_is_routing_number,
        score=30,
        context=("aba", "routing", "wire"),
    ),
    Recognizer(
        kind="local_phone",
        pattern=r"(?<![0-9(+]|[0-9][\x20.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        confirm=_is_phone,
        score=30,
        context=_PHONE_CONTEXT,
    ),
    # The greedy card and phone patterns can consume an adjacent number and fail validation. These fallbacks are bounded.
    Recognizer(
        kind="card_number",
        pattern=r"\b(?:[0-9]{13,19}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b",
        confirm=_is_card,
        score=70,
        context=_CARD_CONTEXT,
        is_fallback=True,
    ),
    Recognizer(
        kind="phone_number",
        pattern=r"\+[0-9]{1,3}[\x20.-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{4}\b",
        confirm=_is_phone,
        score=70,
        context=_PHONE_CONTEXT,
        is_fallback=True,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Add or replace `pii_spans`: the `kind`, `start`, `end` and `score` of each match scoring at least `min_score`.

    Offsets are zero-based code point positions, and `end` is exclusive. Spans are sorted by start, with ties broken
    by recognizer order. Spans of the same kind never overlap, but spans of different kinds may. Null or empty text
    has no spans. Each row is scanned independently and in full, regardless of its id or any duplicates. Other
    columns are preserved, and empty input gives empty output.
    """
    return docs.withColumn(
        "pii_spans", _find_all_spans(text_or_empty(), recognizers, min_score)
    )


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder, named after the first span. No rows are dropped and null text
    stays null. `n_chars` is recomputed; all other columns are unchanged.
    """
    text = F.col("text").cast("string")
    spans = _find_all_spans(text, recognizers, min_score)
    masked_text = let(
        spans,
        lambda detected: F.when(
            F.size(detected) > 0, _mask_spans(text, detected)
        ).otherwise(text),
    )
    return update_char_count(docs.withColumn("text", masked_text))


def _find_all_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: int
) -> Column:
    fallback_kinds = [
        recognizer.kind for recognizer in recognizers if recognizer.is_fallback
    ]

    def drop_covered_fallbacks(sorted_spans: Column) -> Column:
        def filter_spans(running_max_end: Column) -> Column:
            def is_covered(span: Column, i: Column) -> Column:
                return span["end"] <= F.coalesce(
                    F.get(running_max_end, i - 1), F.lit(0)
                )

            return F.filter(
                sorted_spans,
                lambda span, i: ~(
                    span["kind"].isin(fallback_kinds) & is_covered(span, i)
                ),
            )

        return let(prefix_scan(sorted_spans["end"], F.greatest), filter_spans)

    candidate_spans = F.concat(
        *(
            _find_spans(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        )
    )
    accepted_spans = F.sort_array(
        F.filter(candidate_spans, lambda span: span["score"] >= min_score)
    )
    spans = F.transform(
        let(accepted_spans, drop_covered_fallbacks),
        lambda span: span.dropFields("rank"),
    )
    trigger_pattern = "|".join(
        dict.fromkeys(recognizer.trigger for recognizer in recognizers)
    )
    return F.when(text.rlike(trigger_pattern), spans).otherwise(F.array())


def _find_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return a span per valid match and a null per invalid one. Offsets are derived from the match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column, chunks: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            start = end - F.length(matches[i])
            left_context = _substring_from_chunks(
                chunks, F.greatest(start - CONTEXT_CHARS, F.lit(0)), start
            )
            context_text = F.concat_ws(
                " ",
                left_context,
                _substring_from_chunks(chunks, end, end + CONTEXT_CHARS),
            )
            fields = {
                "start": start,
                "rank": F.lit(rank),
                "end": end,
                "kind": F.lit(recognizer.kind),
                "score": _score_match(recognizer, context_text),
            }
            aliased_fields = (value.alias(name) for name, value in fields.items())
            return F.when(recognizer.confirm(matches[i]), F.struct(*aliased_fields))

        offset_deltas = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(prefix_scan(offset_deltas, operator.add), build_span)

    def matches_to_spans(matches: Column) -> Column:
        split_text = F.split(text, recognizer.pattern)
        spans = let(
            split_text,
            lambda gaps: let(
                _split_into_chunks(text),
                lambda chunks: locate_matches(matches, gaps, chunks),
            ),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), matches_to_spans
    )


def _score_match(recognizer: Recognizer, context_text: Column) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        return (
            context_text.rlike(rf"(?iU)\b(?:{'|'.join(words)})\b").cast("int")
            if words
            else F.lit(0)
        )

    adjustment = CONTEXT_BONUS * contains_any(
        recognizer.context
    ) - NEGATIVE_CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT)
    return F.least(recognizer.score + adjustment, F.lit(100))


def _split_into_chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)


def _substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    # `substring` scans from the start of its input, so apply it only to the chunks that overlap the range.
    first_chunk, last_chunk = (
        (offset / _CHUNK_CHARS).cast("int") for offset in (start, end)
    )
    chunk_text = F.array_join(
        F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
    )
    return F.substring(chunk_text, start % _CHUNK_CHARS + 1, end - start)


def _mask_spans(text: Column, spans: Column) -> Column:
    def build_masked_text(chunks: Column, running_max_end: Column) -> Column:
        def render_gap_and_placeholder(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(running_max_end, i - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(
                    _substring_from_chunks(chunks, prev_end, span["start"]), placeholder
                ),
            )

        tail = _substring_from_chunks(
            chunks, F.element_at(running_max_end, -1), F.length(text)
        )
        return F.concat(
            F.array_join(F.transform(spans, render_gap_and_placeholder), ""), tail
        )

    max_ends = prefix_scan(spans["end"], F.greatest)
    return let(
        _split_into_chunks(text),
        lambda chunks: let(
            max_ends, lambda running_max_end: build_masked_text(chunks, running_max_end)
        ),
    )
