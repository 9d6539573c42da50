"""Remove repeated word sequences with relative Lempel-Ziv parsing (Kuruppu et al., 2010).

Passages shuffled to the same partition form a reference block. The block is indexed by its word windows, and each
passage is greedily factorised against the preceding text. A document is therefore parsed against every block that
shares a window with it, and its factors of at least one window in length are its duplicate spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from sitelabels.llm import arrays
from sitelabels.llm.repeats import RepeatSearch, PartitionSizes, remove_repeats
from sitelabels.llm.units import WordUnits


class Factor(NamedTuple):
    """An LZ match: the `length` words at offset `start` duplicate those at offset `source`."""

    start: int
    source: int
    length: int


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, sizes: PartitionSizes = PartitionSizes()
) -> DataFrame:
    """Remove every sequence of `min_words` words that also starts earlier, in the same or another document.

    Words must match exactly, but the whitespace between them may differ. Duplicates are detected on the original
    input, so the first occurrence is kept. Null or empty texts have no words, and long texts are searched in full.
    Null ids sort last, and texts with the same id are ordered by their hash. Duplicate rows are treated as one
    document and get the same result. Empty input returns no rows.

    Returns:
        One row per input row with `doc_id`, `n_words`, `n_removed`, the removed `spans` as word offsets
        [`start`, `end`), and the remaining `text` with its original whitespace. Other columns are dropped.
    """

    def mark_duplicate_windows(passages: WordUnits, _: np.ndarray) -> np.ndarray:
        word_ids = passages.words.dictionary_encode().indices.to_numpy()
        is_duplicate = np.zeros(len(word_ids), bool)
        for factor in find_long_factors(word_ids, passages.bounds, min_words):
            is_duplicate[
                factor.start : factor.start + factor.length - min_words + 1
            ] = True
        return is_duplicate

    deduped_df = remove_repeats(
        docs, RepeatSearch(WordUnits, min_words, True, mark_duplicate_windows), sizes
    )
    return deduped_df.selectExpr(
        "doc_id", "n_units AS n_words", "n_removed", "spans", "string(kept) AS text"
    )


def find_long_factors(
    word_ids: np.ndarray, offsets: np.ndarray, min_words: int
) -> Iterator[Factor]:
    """Parse each passage against the preceding words and yield the factors of at least `min_words` words.

    The index provides a candidate source, and the match is extended until the words differ. A plain greedy parse
    would resume at the end of the factor and miss a match starting just before it, so each boundary is checked for
    an overlapping match.
    """
    starts, sources = _find_match_candidates(word_ids, offsets, min_words)
    passage_ends = np.repeat(offsets[1:], np.diff(offsets))
    candidate_idx = 0
    while candidate_idx < len(starts):
        start = starts[candidate_idx]
        source = sources[candidate_idx]
        max_length = min(passage_ends[start] - start, passage_ends[source] - source)
        is_mismatch = (
            word_ids[start : start + max_length]
            != word_ids[source : source + max_length]
        )
        length = is_mismatch.argmax() or max_length
        yield Factor(start, source, length)

        candidate_idx = starts.searchsorted(start + length, "right")
        straddles_boundary = starts[candidate_idx - 1] + min_words > start + length
        if straddles_boundary:
            candidate_idx -= 1


def _find_match_candidates(
    word_ids: np.ndarray, offsets: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets where a long factor can start and the earliest source of each. The rest are LZ literals."""
    starts = np.flatnonzero(arrays.full_window_mask(offsets, min_words))
    window_ids = arrays.factorize_rows(word_ids[starts[:, None] + np.arange(min_words)])
    sources = starts[arrays.is_first_occurrence(window_ids)][window_ids]
    return starts[sources < starts], sources[sources < starts]
