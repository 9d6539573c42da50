"""Remove bytes duplicated from earlier documents, using suffix arrays and longest previous factor (LPF) arrays.

Among all earlier suffixes, the one with the longest common prefix (LCP) with a given suffix is its nearest earlier
neighbour on either side in the suffix array (Crochemore and Ilie, 2008). The LPF therefore follows from the previous
and next smaller positions. Positions here refer to document order, so that repeats within a document are kept.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from sitelabels.llm import arrays
from sitelabels.llm.repeats import RepeatSearch, PartitionSizes, remove_repeats
from sitelabels.llm.units import ByteUnits


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, sizes: PartitionSizes = PartitionSizes()
) -> DataFrame:
    """Remove every substring of `min_bytes` UTF-8 bytes that also occurs in a document with a lower id.

    Duplicates are detected on the original input, so the first document keeps its copy. Null or empty texts have no
    bytes, and long texts are searched in full. Rows with the same id, including duplicate rows, are never
    deduplicated against each other. Null ids compare equal and sort last. Empty input returns no rows.

    Returns:
        One row per input row with `doc_id`, `n_bytes`, `n_removed`, the removed `spans` as byte offsets
        [`start`, `end`), and `kept_bytes`, which may contain partial characters. Other columns are dropped.
    """

    def mark_duplicate_windows(
        passages: ByteUnits, doc_order: np.ndarray
    ) -> np.ndarray:
        # Identical passages have the same suffixes, so sort them only once, at the position of the first occurrence.
        encoded = arrays.from_bytes(passages.data, passages.bounds).dictionary_encode()
        passage_ids, (data, offsets) = encoded.indices.to_numpy(), arrays.to_bytes(
            encoded.dictionary
        )
        positions = doc_order[arrays.is_first_occurrence(passage_ids)]
        has_long_match = (
            longest_previous_factors(
                data, offsets, positions, floor=min_bytes, depth=min_bytes
            )
            >= min_bytes
        )
        is_later_copy = np.repeat(
            doc_order > positions[passage_ids], np.diff(passages.bounds)
        )
        first_copy_indices = arrays.concat_ranges(
            offsets[passage_ids], offsets[passage_ids + 1]
        )
        return has_long_match[first_copy_indices] | (
            is_later_copy & arrays.full_window_mask(passages.bounds, min_bytes)
        )

    deduped_df = remove_repeats(
        docs, RepeatSearch(ByteUnits, min_bytes, False, mark_duplicate_windows), sizes
    )
    return deduped_df.withColumnsRenamed({"n_units": "n_bytes", "kept": "kept_bytes"})


def longest_previous_factors(
    data: np.ndarray,
    offsets: np.ndarray,
    positions: np.ndarray,
    floor: int = 1,
    depth: int | None = None,
) -> np.ndarray:
    """Return, for each byte, the length of the longest match starting there with a passage at a smaller position.

    Lengths below `floor` are returned as 0. If `depth` is set, a longer factor is only guaranteed a reported length
    of at least `depth`. The factors that start inside it still cover it to its end.
    """
    # Append a unique sentinel to each passage so that matches cannot cross passage boundaries.
    symbols = np.insert(
        data.astype(np.int32), offsets[1:], 256 + np.arange(len(positions))
    )
    suffix_array, lcp = build_suffix_array(symbols, depth)
    suffix_positions = np.repeat(positions, np.diff(offsets) + 1)[suffix_array]
    previous_lcp = _lcp_with_previous_smaller(suffix_positions, lcp, floor)
    next_lcp = _lcp_with_previous_smaller(suffix_positions[::-1], lcp[::-1], floor)[
        ::-1
    ]
    lpf = np.empty(len(symbols), np.int64)
    lpf[suffix_array] = np.maximum(previous_lcp, next_lcp)
    return lpf[symbols < 256]


def build_suffix_array(
    symbols: np.ndarray, depth: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and the LCP array of adjacent suffixes by prefix doubling.

    The last symbol must be unique. Doubling stops once `depth` symbols have been compared, and suffixes that are
    still tied stay in text order.
    """
    n_symbols = len(symbols)
    depth = min(depth or n_symbols, n_symbols)
    rank_levels = [symbols]
    n_classes = int(symbols.max()) + 1
    while True:
        prefix_length = 1 << (len(rank_levels) - 1)
        ranks = rank_levels[-1].astype(np.int64) * n_classes
        ranks[:-prefix_length] += rank_levels[-1][prefix_length:]
        n_classes *= n_classes
        # Use packed rank pairs directly as ranks while they fit in int32, which avoids most sorts.
        if n_classes >= 1 << 31 or 2 * prefix_length >= depth:
            suffix_array, sorted_ranks = _sort_ranks(ranks, n_classes)
            dense_ranks = np.cumsum(
                np.concatenate([[False], sorted_ranks[1:] != sorted_ranks[:-1]])
            )
            n_classes = int(dense_ranks[-1]) + 1
            if n_classes == n_symbols or 2 * prefix_length >= depth:
                break
            ranks[suffix_array] = dense_ranks
        rank_levels.append(ranks.astype(np.int32))
    suffix_array = np.sort((dense_ranks << 32) | suffix_array) & 0xFFFFFFFF

    rank_boundaries = np.flatnonzero(dense_ranks[1:] != dense_ranks[:-1])
    left = suffix_array[rank_boundaries]
    right = suffix_array[rank_boundaries + 1]
    for level, ranks in reversed(list(enumerate(rank_levels))):
        step = (ranks.take(left) == ranks.take(right)) << level
        left += step
        right += step
    lcp = np.full(n_symbols - 1, 2 * prefix_length)
    lcp[rank_boundaries] = left - suffix_array[rank_boundaries]
    return suffix_array, lcp


def _sort_ranks(ranks: np.ndarray, n_classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and the sorted ranks. Sorting packed (rank, index) pairs is much faster when they fit."""
    index_bits = len(ranks).bit_length()
    if n_classes << index_bits >= 1 << 63:
        order = np.argsort(ranks)
        return order, ranks[order]
    packed = np.sort((ranks << index_bits) | np.arange(len(ranks)))
    return packed & ((1 << index_bits) - 1), packed >> index_bits


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, floor: int
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix that has a smaller position, by pointer jumping."""
    pointers = np.arange(len(positions)) - 1
    match_lengths = np.concatenate([[0], lcp])
    active = np.flatnonzero(match_lengths >= floor)
    while len(active):
        active = active.compress(positions[pointers[active]] >= positions[active])
        skipped = pointers[active]
        new_lengths = np.minimum(match_lengths[active], match_lengths[skipped])
        match_lengths[active], pointers[active] = new_lengths, pointers[skipped]
        active = active.compress(new_lengths >= floor)
    return match_lengths * (match_lengths >= floor)
