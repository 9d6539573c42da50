"""Represent a batch of texts as a flat sequence of bytes or words, the units used for substring deduplication."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from sitelabels.llm import arrays

_STRIDE = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15


class ByteUnits:
    """Texts as UTF-8 bytes. `bounds` holds the start offset of each text, followed by the total length."""

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = arrays.to_bytes(texts)

    def symbols(self) -> np.ndarray:
        """Return one integer per unit. Equal units map to the same integer in every batch."""
        return self.data

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract each range of units as a separate text."""
        return arrays.from_bytes(
            self.data[arrays.concat_ranges(starts, ends)],
            arrays.sizes_to_offsets(ends - starts),
        )

    def without(self, remove_mask: np.ndarray) -> pa.Array:
        """Return the texts with the masked units removed."""
        return arrays.from_bytes(
            self.data[~remove_mask],
            arrays.sizes_to_offsets(arrays.segment_sums(~remove_mask, self.bounds)),
        )


class WordUnits:
    """Texts as words split on ASCII whitespace, with the same interface as `ByteUnits`."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.words, self.bounds = arrays.split_words(texts)

    def symbols(self) -> np.ndarray:
        encoded = self.words.dictionary_encode()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        return hashes[encoded.indices.to_numpy()]

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return arrays.join_words(self.words, starts, ends)

    def without(self, remove_mask: np.ndarray) -> pa.Array:
        """Return the texts with the masked words and their trailing whitespace removed."""
        byte_units = ByteUnits(self.texts)
        is_space = arrays.is_space(byte_units.data)
        can_start_word = np.concatenate([[True], is_space])
        can_start_word[byte_units.bounds] = True
        starts = np.flatnonzero(can_start_word[:-1] & ~is_space)
        ends = np.minimum(
            np.append(starts, len(is_space))[1:],
            np.repeat(byte_units.bounds[1:], np.diff(self.bounds)),
        )
        return byte_units.without(
            arrays.covered(len(is_space), starts[remove_mask], ends[remove_mask])
        )


Units = ByteUnits | WordUnits


def iter_anchor_runs(
    units: Units, window_size: int, anchor_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (starts, ends, anchor hashes) for runs of consecutive windows that share an anchor.

    A window's anchor is its minimizer: the n-gram of `anchor_size` units with the lowest hash (Roberts et al., 2004).
    Identical windows have the same anchor, and adjacent windows usually share one.
    """
    symbols = units.symbols()
    is_full_window = arrays.full_window_mask(units.bounds, window_size)
    index_bits = (_STRIDE + window_size).bit_length()
    for batch_start in range(0, len(symbols) - window_size + 1, _STRIDE):
        hashes = arrays.mix64(
            _rolling_hashes(
                symbols[batch_start : batch_start + _STRIDE + window_size - 1],
                anchor_size,
            )
        )
        packed = (hashes << index_bits) | np.arange(len(hashes), dtype=np.uint64)
        anchor_indices = (
            _sliding_minima(packed, window_size - anchor_size + 1)
            & ((1 << index_bits) - 1)
        ).view(np.int64)
        anchor_indices[
            ~is_full_window[batch_start : batch_start + len(anchor_indices)]
        ] = -1
        run_offsets = arrays.run_offsets(anchor_indices)
        is_valid_run = anchor_indices[run_offsets[:-1]] >= 0
        starts = run_offsets[:-1][is_valid_run]
        ends = run_offsets[1:][is_valid_run]
        yield batch_start + starts, batch_start + ends, arrays.mix64(
            hashes[anchor_indices[starts]]
        ).view(np.int64)


def _rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of every window of `width` symbols by recursively combining half-width hashes."""
    if width == 1:
        return symbols.astype(np.uint64)
    half_width = width // 2
    half_hashes = _rolling_hashes(symbols, half_width)
    hashes = (
        half_hashes[:-half_width] * pow(_HASH_BASE, half_width, 1 << 64)
        + half_hashes[half_width:]
    )
    return hashes[:-1] * _HASH_BASE + symbols[width - 1 :] if width % 2 else hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
