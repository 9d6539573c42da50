"""Byte-level BPE implemented in SQL and run on an embedded DuckDB, one batch of texts at a time."""

from __future__ import annotations

import base64
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate, chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex

from sitelabels.llm import arrays
from sitelabels.llm.pretokenize import (
    SPLIT_PATTERN,
    encode_by_chunks,
    encode_distinct,
    pack_ids,
)

# Each iteration merges the lowest-ranked pair in every word, leftmost first on ties. The left row is dropped, the
# right row becomes the merged token (whose id is that rank), and the preceding row's `next_token` is updated.
MERGE_TO_FIXPOINT_SQL = """
WITH RECURSIVE tokens (word, place, token, next_token, settled) AS (
    SELECT word, place, token, next_token, false FROM single_bytes
    UNION ALL
    SELECT word,
           CASE WHEN place > pair_place THEN place - 1 ELSE place END,
           CASE WHEN place = pair_place + 1 THEN merged ELSE token END,
           CASE WHEN place = pair_place - 1 THEN merged ELSE next_token END,
           merged IS NULL
    FROM tokens LEFT JOIN (
        SELECT word, (best >> 32)::INTEGER AS merged, (best & 4294967295)::INTEGER AS pair_place
        FROM (
            SELECT word, min((rank::BIGINT << 32) + place) AS best
            FROM tokens JOIN merges USING (token, next_token)
            WHERE NOT settled
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT settled AND place IS DISTINCT FROM pair_place
)
SELECT word, token FROM tokens WHERE settled ORDER BY word, place
"""

# A token can end mid-character, so bytes are concatenated as hex. Texts with an unknown token id are filtered out.
DECODE_SQL = """
SELECT text_no, unhex(string_agg(hex_bytes, '' ORDER BY place)) AS decoded
FROM ids LEFT JOIN spellings USING (token)
GROUP BY text_no
HAVING count(hex_bytes) = count(*)
"""

_QUERY_ROWS = 400_000
_OVERLAP_BYTES = 32


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. `tokens` maps each `token` id to its `bytes`; `merges` maps mergeable pairs to their `rank`."""

    tokens: pa.Table
    merges: pa.Table
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for every single byte"
            )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        tokens = pa.table(
            {
                "token": pa.array(ranks.values(), pa.int32()),
                "bytes": pa.array(ranks.keys(), pa.binary()),
            }
        )
        merge_columns = list(np.array(merges, np.int32).reshape(-1, 3).T)
        return cls(
            tokens,
            pa.table(merge_columns, names=["token", "next_token", "rank"]),
            pattern,
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        fields = Path(path).read_bytes().split()
        return cls.from_ranks(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))),
            pattern,
        )


class Codec:
    """Per-task BPE encoder and decoder. Token ids are packed as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        self.pattern = regex.compile(vocabulary.pattern)
        self.ranks = dict(
            zip(
                vocabulary.tokens["bytes"].to_numpy(),
                vocabulary.tokens["token"].to_numpy().tolist(),
            )
        )
        self.token_sizes = {rank: len(token) for token, rank in self.ranks.items()}
        self.byte_tokens = np.array(
            [self.ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.window_bytes = max(4 * _OVERLAP_BYTES, *self.token_sizes.values())
        self.database = duckdb.connect(config={"threads": 1})
        self.database.from_arrow(vocabulary.merges).create("merges")
        self.database.from_arrow(vocabulary.tokens).select(
            "token, hex(bytes) AS hex_bytes"
        ).create("spellings")

    def encode(self, texts: pa.Array) -> pa.Array:
        use_chunks = self.pattern.pattern == SPLIT_PATTERN
        return pack_ids(
            encode_by_chunks(texts, self._encode_texts)
            if use_chunks
            else self._encode_texts(texts)
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each packed id list to bytes, or to null if it is truncated or has an out-of-vocabulary id."""
        batch_slices = arrays.iter_slices(
            arrays.byte_lengths(packed_ids), 4 * _QUERY_ROWS
        )
        return pa.concat_arrays(
            [self._decode_part(packed_ids[batch_slice]) for batch_slice in batch_slices]
        )

    def _decode_part(self, packed_ids: pa.Array) -> pa.Array:
        sizes = arrays.byte_lengths(packed_ids)
        valid_rows = np.flatnonzero(sizes % 4 == 0)
        data, offsets = arrays.to_bytes(packed_ids.take(valid_rows))
        tokens = data.view("<i4")
        text_ids = valid_rows[arrays.parent_indices(offsets // 4)]
        self.database.register(
            "ids",
            pa.table(
                {"text_no": text_ids, "place": np.arange(len(tokens)), "token": tokens}
            ),
        )
        decoded = dict(self.database.execute(DECODE_SQL).fetchall())
        return pa.array(
            [decoded.get(row) if size else b"" for row, size in enumerate(sizes)],
            pa.binary(),
        )

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        encoded = [pa.array([], pa.list_(pa.uint32()))]
        for batch_slice in arrays.iter_slices(arrays.byte_lengths(texts), _QUERY_ROWS):
            matches = [
                self.pattern.findall(text)
                for text in texts[batch_slice].cast(pa.string()).to_numpy(False)
            ]
            words = pa.array(
                chain.from_iterable(matches), pa.binary()
            ).dictionary_encode()
            offsets = arrays.sizes_to_offsets(np.fromiter(map(len, matches), np.int64))
            encoded.append(encode_distinct(words, offsets, self._encode_words))
        return pa.concat_arrays(encoded)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, looking up single-token words directly and merging very long words in windows."""
        token_ids = np.array(
            [self.ranks.get(word, -1) for word in words.to_numpy(False)], np.int64
        )
        is_token = token_ids >= 0
        is_long = arrays.byte_lengths(words) > self.window_bytes
        encoded = [
            self._merge(words.filter(~is_token & ~is_long)),
            arrays.to_list_array(
                token_ids[is_token].astype(np.uint32), np.arange(is_token.sum() + 1)
            ),
            self._merge_long(words.filter(is_long).to_pylist()),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(is_token + 2 * is_long, kind="stable"))
        )

    def _merge(self, words: pa.Array) -> pa.ListArray:
        merged = [pa.array([], pa.list_(pa.uint32()))]
        for batch_slice in arrays.iter_slices(arrays.byte_lengths(words), _QUERY_ROWS):
            data, offsets = arrays.to_bytes(words[batch_slice])
            word_ids = arrays.parent_indices(offsets).astype(np.int32)
            tokens = self.byte_tokens[data]
            next_tokens = np.roll(tokens, -1)
            next_tokens[offsets[1:] - 1] = -1
            positions = (np.arange(len(data)) - offsets[word_ids]).astype(np.int32)
            rows = pa.table(
                {
                    "word": word_ids,
                    "place": positions,
                    "token": tokens,
                    "next_token": next_tokens,
                }
            )
            result = (
                self.database.register("single_bytes", rows)
                .execute(MERGE_TO_FIXPOINT_SQL)
                .fetchnumpy()
            )
            word_offsets = np.searchsorted(result["word"], np.arange(len(offsets)))
            merged.append(
                arrays.to_list_array(result["token"].view(np.uint32), word_offsets)
            )
        return pa.concat_arrays(merged)

    def _merge_long(self, words: list[bytes]) -> pa.ListArray:
        """Merge overlapping windows and splice the results, since merging a whole word is quadratic in its length."""
        windows = list(
            {word[start:end] for word in words for start, end in self._windows(word)}
        )
        cache = dict(
            zip(windows, self._merge(pa.array(windows, pa.binary())).to_pylist())
        )
        return pa.array(
            [self._splice(word, cache) for word in words], pa.list_(pa.uint32())
        )

    def _windows(self, word: bytes) -> list[tuple[int, int]]:
        starts = range(
            0, len(word) - _OVERLAP_BYTES, self.window_bytes - _OVERLAP_BYTES
        )
        return [(start, start + self.window_bytes) for start in starts]

    def _splice(self, word: bytes, cache: dict[bytes, list[int]]) -> list[int]:
        """Splice the tokens of adjacent windows at a token that both have at the same byte offset.

        The result is exact: a token sequence is the BPE encoding of its bytes if and only if every adjacent pair
        is the encoding of its own bytes. If two windows share no such token, the later one is re-encoded from an
        earlier offset.
        """
        spliced: list[tuple[int, int]] = []
        for start, end in self._windows(word):
            lookback = 1
            while True:
                window = word[start:end]
                if window not in cache:
                    cache[window] = self._merge(pa.array([window])).to_pylist()[0]
                window_tokens = list(
                    zip(
                        accumulate(
                            map(self.token_sizes.get, cache[window]), initial=start
                        ),
                        cache[window],
                    )
                )
                common = set(spliced[bisect_left(spliced, (start,)) :]).intersection(
                    window_tokens
                )
                if common or start == 0:
                    break
                start = spliced[max(len(spliced) - lookback, 0)][0]
                lookback = 2 * lookback
            splice_point = min(common, default=(0,))
            spliced[bisect_left(spliced, splice_point) :] = window_tokens[
                bisect_left(window_tokens, splice_point) :
            ]
        return [token for _, token in spliced]
