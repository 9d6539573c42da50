"""Arrow and NumPy helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

Kernel = Callable[[pa.Array], pa.Array]


def apply_arrow_kernel(
    column: Column,
    kernel_factory: Callable[[], Kernel],
    result_type: str,
    slice_bytes: int,
) -> Column:
    """Apply a kernel, initialized once per task, to a non-null string or binary column.

    To bound memory usage, the kernel receives about `slice_bytes` at a time, or a single larger value.
    Python workers are reused across tasks, so unused Arrow memory is released rather than held through later stages.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            for batch_slice in iter_slices(byte_lengths(batch), slice_bytes):
                yield kernel(batch[batch_slice])
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, result_type)(column)


def iter_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totaling at most `max_size`. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges `[start, end)` into one array."""
    offsets = sizes_to_offsets(ends - starts)
    return np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to zero."""
    non_empty = np.flatnonzero(np.diff(offsets))
    totals = np.zeros(len(offsets) - 1, np.int64)
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=np.int64)
    return totals


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal in all keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by at least one half-open range."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, np.int32(1))
    np.add.at(depth, ends, np.int32(-1))
    return np.cumsum(depth, out=depth)[:-1] > 0


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of True values, split at segment boundaries."""
    edges = np.union1d(np.flatnonzero(mask[1:] != mask[:-1]) + 1, offsets)
    is_true_run = mask[edges[:-1]]
    return edges[:-1][is_true_run], edges[1:][is_true_run]


def full_window_mask(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the positions where a window of `window_size` elements can start and fit in its segment."""
    mask = np.ones(offsets[-1], bool)
    mask[
        concat_ranges(
            np.maximum(offsets[:-1], offsets[1:] - window_size + 1), offsets[1:]
        )
    ] = False
    return mask


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Assign each distinct row an integer code, starting from 0 in order of first occurrence."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        row_type,
        len(matrix),
        [None, pa.py_buffer(np.ascontiguousarray(matrix).ravel())],
    )
    return rows.dictionary_encode().indices.to_numpy()


def is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Mark the first occurrence of each code. Codes must be assigned from 0 in order of first occurrence."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    return mixed ^ (mixed >> 31)


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy()


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a non-null string or binary array, and its value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of each segment of `data`. Offsets are in elements, not bytes."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.Array) -> np.ndarray:
    return sizes_to_offsets(pc.list_value_length(lists).to_numpy())


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened words and each text's offset into them."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string(), safe=False))
    flat_parts = parts.flatten()
    is_word = byte_lengths(flat_parts) > 0
    return flat_parts.filter(is_word).cast(pa.binary()), sizes_to_offsets(
        segment_sums(is_word, list_offsets(parts))
    )


def join_words(words: pa.Array, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Join the words in each half-open range with single spaces."""
    return pc.binary_join(
        to_list_array(
            words.take(concat_ranges(starts, ends)), sizes_to_offsets(ends - starts)
        ),
        b" ",
    )
