"""Split texts into chunks that a byte-level tokenizer encodes independently, so each distinct chunk is encoded once."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from sitelabels.llm import arrays

# Pre-tokenization regex for byte-level BPE: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Non-ASCII whitespace code points.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:]) for code in _UNICODE_SPACES
]

BATCH_BYTES = 32 << 20
_SCAN_BYTES = 1 << 20

Encoder = Callable[[pa.Array], pa.ListArray]


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def encode_by_chunks(texts: pa.Array, encode: Encoder) -> pa.ListArray:
    """Return each text's token ids, encoding each distinct chunk once. `encode` must split by `SPLIT_PATTERN`."""
    splits = [
        _split_into_chunks(texts[span])
        for span in arrays.iter_slices(arrays.byte_lengths(texts), _SCAN_BYTES)
    ]
    dict_chunks = pa.chunked_array(
        [chunks for chunks, _ in splits], pa.binary()
    ).dictionary_encode()
    offsets = arrays.sizes_to_offsets(np.concatenate([counts for _, counts in splits]))
    del splits
    dict_chunks = dict_chunks.combine_chunks()
    pa.default_memory_pool().release_unused()
    ids = encode_distinct(dict_chunks, offsets, encode)
    del dict_chunks
    pa.default_memory_pool().release_unused()
    return ids


def encode_distinct(
    chunks: pa.DictionaryArray, offsets: np.ndarray, encode: Encoder
) -> pa.ListArray:
    """Encode the distinct chunks, then concatenate the token ids of the chunks between consecutive offsets."""
    ids = encode(chunks.dictionary).take(chunks.indices)
    return arrays.to_list_array(ids.values, ids.offsets.to_numpy()[offsets])


def pack_ids(ids: pa.ListArray, id_type: str = "<u4") -> pa.Array:
    """Serialize each list of token ids to one binary value, as little-endian uint32 by default."""
    return arrays.from_bytes(
        ids.flatten().to_numpy().astype(id_type, copy=False), arrays.list_offsets(ids)
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the chunks and the number of chunks in each text.

    `SPLIT_PATTERN` has no lookbehind and only looks ahead after whitespace, so it is safe to split where
    whitespace follows non-whitespace and where an ASCII symbol follows an ASCII letter.
    """
    data, offsets = arrays.to_bytes(texts)
    is_space = arrays.is_space(data)
    is_letter = ((data | 0x20) - np.uint8(ord("a"))) < 26
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (is_space[1:] & (data[:-1] > 0x20)) | (
        is_letter[:-1] & (data[1:] < ord("0"))
    )

    after_multibyte = np.flatnonzero(is_split[2:] & (data[1:] >= 0x80)) + 2
    suffixes = (data[after_multibyte - 2].astype(np.int32) << 8) | data[
        after_multibyte - 1
    ]
    is_split[after_multibyte[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    is_split[offsets] = True
    split_points = np.flatnonzero(is_split)
    return arrays.from_bytes(data, split_points), np.diff(
        np.searchsorted(split_points, offsets)
    )
