"""Language-independent character, word and line statistics for texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sitelabels.llm import arrays
from sitelabels.llm.documents import WORD_PATTERN

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

STATISTICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "markup characters",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in windows that occur more than once, the first time included",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_doubled_words": "words that equal the word before them",
    "n_capitals": "letters from A to Z",
    "n_digits": "digits",
    "n_exclamations": "exclamation marks",
    "n_pauses": "full stops and commas",
}

_COUNTED_BYTES = {
    "n_symbols": SYMBOLS,
    "n_capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "n_digits": b"0123456789",
    "n_exclamations": b"!",
    "n_pauses": b".,",
}


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all `STATISTICS` for a batch of texts. Counts are exact: values are compared, not their hashes."""
    data, offsets = arrays.to_bytes(texts)
    is_char_start = (data & 0xC0) != 0x80
    counts = {
        "word_chars": arrays.segment_sums(
            is_char_start & ~arrays.is_space(data), offsets
        )
    }
    for name, byte_values in _COUNTED_BYTES.items():
        lookup_table = bytes(byte in byte_values for byte in range(256))
        counts[name] = arrays.segment_sums(
            np.frombuffer(data.tobytes().translate(lookup_table), bool), offsets
        )
    counts |= _word_counts(texts) | _line_counts(texts)
    return {name: counts[name] for name in STATISTICS}


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words, offsets = arrays.split_words(texts)
    word_ids = _factorize_within_texts(words, arrays.parent_indices(offsets))

    starts = np.flatnonzero(arrays.full_window_mask(offsets, REPEAT_WINDOW))
    # Skip windows containing a word that occurs only once, since they cannot repeat.
    singleton_cumsum = arrays.sizes_to_offsets(np.bincount(word_ids)[word_ids] == 1)
    starts = starts[
        singleton_cumsum[starts] == singleton_cumsum[starts + REPEAT_WINDOW]
    ]
    window_ids = arrays.factorize_rows(
        word_ids[starts[:, None] + np.arange(REPEAT_WINDOW)]
    )
    repeat_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    return {
        "n_words": np.diff(offsets),
        "n_repeat_words": arrays.segment_sums(
            arrays.covered(len(word_ids), repeat_starts, repeat_starts + REPEAT_WINDOW),
            offsets,
        ),
        "n_distinct_words": arrays.segment_sums(
            arrays.is_first_occurrence(word_ids), offsets
        ),
        "n_doubled_words": arrays.segment_sums(
            np.diff(word_ids, prepend=-1) == 0, offsets
        ),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD_PATTERN)
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = _factorize_within_texts(lines.flatten().filter(has_word), text_indices)
    return {
        "n_lines": np.bincount(text_indices, minlength=len(texts)),
        "n_dup_lines": np.bincount(
            text_indices[~arrays.is_first_occurrence(line_ids)], minlength=len(texts)
        ),
    }


def _factorize_within_texts(values: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    """Assign an integer id to each distinct (text, value) pair, in order of first appearance."""
    composite_keys = (
        text_indices << 32
    ) | values.dictionary_encode().indices.to_numpy()
    return pa.array(composite_keys).dictionary_encode().indices.to_numpy()
