"""Bounded edit distance checks for strings, using only built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitelabels.functions.search import binary_search_max, power_of_two
from sitelabels.llm.expressions import bind, let

SKETCH_BITS_PER_EDIT = 4
# Each additional edit widens the band and increases the number of probe segments per line.
MAX_EDITS = 14
_PREFILTER_CHARS = 64
_CHARACTER_BUCKETS = 32
_BLOCK_CHARS = 16
_UTF32_BYTES = 4


def is_within_edit_distance(
    left: Column, right: Column, max_edits: int, row_limit: Column | None = None
) -> Column:
    """Check whether two strings differ by at most `max_edits` code point insertions, deletions and substitutions.

    `row_limit` optionally lowers that limit per row.
    """
    limit = (
        F.lit(max_edits) if row_limit is None else F.least(row_limit, F.lit(max_edits))
    )

    def check_pair(texts: Column, threshold: Column) -> Column:
        encoded = F.transform(texts, lambda text: F.encode(text, "UTF-32"))
        distance = bind(
            encoded,
            lambda pair: _banded_edit_distance(pair[0], pair[1], max_edits, threshold),
        )
        return passes_edit_prefilter(texts[0], texts[1], threshold) & (
            distance <= threshold
        )

    is_within = bind(
        F.array(left, right),
        lambda texts: bind(limit, lambda threshold: check_pair(texts, threshold)),
    )
    return (F.abs(F.length(left) - F.length(right)) <= limit) & is_within


def passes_edit_prefilter(left: Column, right: Column, limit: Column) -> Column:
    """Cheaply check whether two strings may be within `limit` edits, with no false negatives and few false positives.

    Spark's `levenshtein` is quadratic in the length, so only the prefixes of long strings are compared. Truncating
    both to the same length increases the distance by at most their length difference.
    """
    length_diff = F.abs(F.length(left) - F.length(right))
    slack = F.when(
        F.greatest(F.length(left), F.length(right)) > _PREFILTER_CHARS, length_diff
    ).otherwise(0)
    prefixes = (F.substring(text, 1, _PREFILTER_CHARS) for text in (left, right))
    is_close = F.call_function("levenshtein", *prefixes, limit + slack) >= 0
    return (length_diff <= limit) & (
        F.startswith(left, F.substring(right, 1, _PREFILTER_CHARS // 2)) | is_close
    )


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix, in code points."""
    min_length = F.least(F.length(left), F.length(right))
    return let(
        min_length,
        lambda upper: binary_search_max(
            upper, lambda length: F.startswith(left, F.left(right, length))
        ),
    )


def bigram_sketch(text: Column) -> Column:
    """Return a 64-bit sketch in which each character bigram flips one bit, so an edit changes at most four bits."""

    def build_sketch(characters: Column) -> Column:
        def bigram_bit(character: Column, index: Column) -> Column:
            return F.call_function(
                "shiftleft",
                F.lit(1).cast("long"),
                F.hash(character, F.get(characters, index + 1)),
            )

        return F.aggregate(
            F.transform(characters, bigram_bit),
            F.lit(0).cast("long"),
            lambda acc, x: acc.bitwiseXOR(x),
        )

    return let(F.split(text, ""), build_sketch)


def character_histogram(text: Column) -> Column:
    """Count the characters of the text in each of a fixed number of buckets."""

    def count_buckets(bucket_ids: Column) -> Column:
        def count(bucket: Column) -> Column:
            return F.octet_length(bucket_ids) - F.octet_length(
                F.replace(bucket_ids, F.char(bucket))
            )

        return F.transform(F.sequence(F.lit(1), F.lit(_CHARACTER_BUCKETS)), count)

    # Bucket ids start at 1 because Spark treats translating to the null character as a deletion.
    bucket_chars = "".join(chr(byte % _CHARACTER_BUCKETS + 1) for byte in range(256))
    return let(
        F.translate(last_utf8_bytes(text), "".join(map(chr, range(256))), bucket_chars),
        count_buckets,
    )


def last_utf8_bytes(text: Column) -> Column:
    """Return the last UTF-8 byte of each character, decoded as Latin-1. It holds the code point's low six bits."""
    return F.regexp_replace(
        F.decode(text.cast("binary"), "ISO-8859-1"),
        r"[\xC0-\xFF][\x80-\xBF]*(?=[\x80-\xBF])",
        "",
    )


def histogram_distance(left: Column, right: Column) -> Column:
    """Return the L1 distance between two `character_histogram` results.

    A substitution adds at most two, and an insertion or deletion at most one.
    """
    return sum(
        F.abs(F.get(left, bucket) - F.get(right, bucket))
        for bucket in range(_CHARACTER_BUCKETS)
    )


def _utf32_substring(encoded: Column, start: Column, length: int = 1) -> Column:
    """Slice UTF-32 text by character offset. Unlike slicing a string, this does not scan from the beginning."""
    return F.substring(encoded, _UTF32_BYTES * start + 1, _UTF32_BYTES * length)


def _banded_edit_distance(
    row_text: Column, column_text: Column, band: int, limit: Column
) -> Column:
    """Return the edit distance of two UTF-32 texts, or an arbitrary value above `limit` if it exceeds `limit`.

    Neither `limit` nor the length difference may exceed `band`.

    Implements Myers' bit-parallel algorithm on a diagonal band (Hyyrö, 2003). One bit vector marks the cells of a
    DP column with a vertical delta of +1 (`rises`), and another those with -1 (`falls`). An alignment must get from
    the main diagonal to the target diagonal, which ends in the last cell, so it stays within the `band + 1`
    diagonals around the two (Ukkonen, 1985). The distance is tracked along the target diagonal, where it never
    decreases.

    Between edits, a column quickly converges to a V shape with a single minimum, and `valley` is that cell's
    diagonal. While the characters on it match, the next column is identical. One comparison checks this for a whole
    block of columns, so only the blocks around the edits are processed character by character.
    """
    width = band + 1
    n_rows, n_columns = (
        (F.octet_length(text) / _UTF32_BYTES).cast("int")
        for text in (row_text, column_text)
    )

    def make_state(pos_deltas: Column, neg_deltas: Column, distance: Column) -> Column:
        is_v_shaped = (pos_deltas + neg_deltas + 1).bitwiseOR(
            neg_deltas.bitwiseAND(neg_deltas + 1)
        ).bitwiseAND((1 << width) - 1) == 0
        min_diagonal = F.when(is_v_shaped, F.bit_count(neg_deltas))
        return F.struct(
            pos_deltas.alias("rises"),
            neg_deltas.alias("falls"),
            distance.alias("distance"),
            min_diagonal.alias("valley"),
        )

    def advance_column(
        state: Column,
        row_chars: Column,
        offset: Column,
        character: Column,
        target_diagonal: Column,
    ) -> Column:
        pos_deltas = state["rises"]
        neg_deltas = state["falls"]
        matches = _bitwise_or_all(
            *(
                F.when(F.get(row_chars, offset + bit) == character, 1 << bit).otherwise(
                    0
                )
                for bit in range(width)
            )
        )

        def compute_diagonal_zeros(match_mask: Column) -> Column:
            carries = (match_mask.bitwiseAND(pos_deltas) + pos_deltas).bitwiseXOR(
                pos_deltas
            )
            return _bitwise_or_all(carries, match_mask, neg_deltas).bitwiseAND(
                (1 << width) - 1
            )

        def compute_next_state(diagonal_zeros: Column) -> Column:
            horizontal_pos = _bitwise_or_all(
                neg_deltas, F.bitwise_not(_bitwise_or_all(diagonal_zeros, pos_deltas))
            )
            shifted_zeros = F.shiftright(diagonal_zeros, 1)
            next_pos = _bitwise_or_all(
                diagonal_zeros.bitwiseAND(pos_deltas),
                F.bitwise_not(_bitwise_or_all(shifted_zeros, horizontal_pos)),
            )
            distance = (
                state["distance"] + 1 - F.bit_get(diagonal_zeros, target_diagonal)
            )
            return bind(
                shifted_zeros.bitwiseAND(horizontal_pos),
                lambda next_neg: make_state(next_pos, next_neg, distance),
            )

        can_skip = (F.get(row_chars, offset + state["valley"]) == character) | (
            state["distance"] > limit
        )
        return F.when(can_skip, state).otherwise(
            bind(bind(matches, compute_diagonal_zeros), compute_next_state)
        )

    def scan_band(main_diagonal: Column, target_diagonal: Column) -> Column:
        """Compute the distance along `target_diagonal`. Diagonals are indexed from the top of the band."""

        def advance_block(state: Column, start: Column) -> Column:
            def scan_columns(row_chars: Column) -> Column:
                def step(acc: Column, offset: Column) -> Column:
                    return bind(
                        _utf32_substring(column_text, start + offset),
                        lambda char: advance_column(
                            acc, row_chars, offset, char, target_diagonal
                        ),
                    )

                block_size = F.least(n_columns - start, F.lit(_BLOCK_CHARS))
                return F.aggregate(F.sequence(F.lit(0), block_size - 1), state, step)

            first_row = start - main_diagonal
            row_indices = F.sequence(first_row, first_row + (_BLOCK_CHARS + band - 1))
            characters = F.transform(
                row_indices,
                lambda index: F.when(index >= 0, _utf32_substring(row_text, index)),
            )
            block_matches = _utf32_substring(
                row_text, first_row + state["valley"], _BLOCK_CHARS
            ) == _utf32_substring(column_text, start, _BLOCK_CHARS)
            can_skip = (
                (state["distance"] > limit) | block_matches | (start == n_columns)
            )
            return F.when(can_skip, state).otherwise(bind(characters, scan_columns))

        padding_mask = power_of_two(main_diagonal) - 1
        initial_state = make_state(
            (1 << width) - 1 - padding_mask,
            padding_mask,
            F.abs(target_diagonal - main_diagonal),
        )
        return F.aggregate(
            F.sequence(F.lit(0), n_columns, F.lit(_BLOCK_CHARS)),
            initial_state,
            advance_block,
        )["distance"]

    length_diff = n_rows - n_columns
    return bind(
        F.shiftright(band - length_diff, 1),
        lambda main: bind(main + length_diff, lambda target: scan_band(main, target)),
    )


def _bitwise_or_all(*masks: Column) -> Column:
    return reduce(lambda acc, x: acc.bitwiseOR(x), masks)
