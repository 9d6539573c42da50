"""Order MinHash fingerprints (Marçais et al., 2019), using only built-in Spark expressions.

A text is represented as a sequence of k-mers (shingles of k consecutive words). Repeated k-mers are numbered by
occurrence so that each one counts. Each permutation selects its few lowest-ranked k-mers, which are then hashed in
text order. Two texts produce the same hash only if they contain those k-mers in the same order, so the fraction of
matching hashes decreases with edit distance, even when plain MinHash would see identical k-mer sets.

The permutations are rotations of a single hash ring. Each is as uniform as an independent hash, and together they
need one sort instead of one pass per permutation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelabels.functions.search import count_less_than, long_array_literal
from sitelabels.llm.documents import text_or_empty, words
from sitelabels.llm.expressions import let

# Each entry packs a hash (high bits) and a position (low bits) into a long, since longs sort much faster than structs.
_POSITION_MASK = (1 << 30) - 1


def fingerprint_documents(
    docs: DataFrame, kmer_words: int = 5, tuple_size: int = 2, tuples: int = 64
) -> DataFrame:
    """Add or replace `fingerprint`, the `order_minhash` of each row's full text.

    Null, empty and whitespace-only texts get the same fingerprint. Other columns pass through unused, so ids may be
    null or non-unique, and duplicate rows get identical fingerprints. Empty input gives empty output.
    """
    return docs.withColumn(
        "fingerprint", order_minhash(text_or_empty(), kmer_words, tuple_size, tuples)
    )


def order_minhash(
    text: Column, kmer_words: int = 5, tuple_size: int = 2, tuples: int = 64
) -> Column:
    """Return an array of `tuples` integers, each the hash of `tuple_size` selected k-mers in text order.

    The text is padded at both ends, so every word appears in `kmer_words` k-mers and even the shortest text has
    at least one. A larger `tuple_size` makes the fingerprint more sensitive to order.
    """
    if min(kmer_words, tuple_size, tuples) < 1:
        raise ValueError("kmer_words, tuple_size and tuples must be at least 1")
    rotations = long_array_literal(
        [(i << 64) // tuples - (1 << 63) for i in range(tuples)]
    )

    def build_signature(kmers: Column, ring: Column) -> Column:
        def hash_tuple(start_index: Column) -> Column:
            positions = F.array(
                *(
                    _entry_position(ring[(start_index + offset) % F.size(ring)])
                    for offset in range(tuple_size)
                )
            )
            return F.hash(
                F.transform(
                    F.sort_array(positions),
                    lambda position: _entry_hash(kmers[position]),
                )
            )

        return F.transform(
            rotations, lambda rotation: let(count_less_than(ring, rotation), hash_tuple)
        )

    text_kmers = let(words(text), lambda tokens: _kmers(tokens, kmer_words))
    return let(
        text_kmers,
        lambda kmers: let(
            _build_hash_ring(kmers), lambda ring: build_signature(kmers, ring)
        ),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching tuples in two fingerprints: 1 for identical texts, about 0 for unrelated ones."""
    matches = F.filter(
        F.zip_with(left, right, lambda x, y: x == y), lambda is_match: is_match
    )
    return F.size(matches) / F.size(left)


def to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a hex string with eight digits per tuple."""
    hex_values = F.transform(
        fingerprint, lambda value: F.lpad(F.right(F.hex(value), F.lit(8)), 8, "0")
    )
    return F.lower(F.array_join(hex_values, ""))


def _kmers(tokens: Column, k: int) -> Column:
    def build_entry(end_position: Column) -> Column:
        return _pack_entry(
            F.xxhash64(
                *(F.get(tokens, end_position - lag) for lag in reversed(range(k)))
            ),
            end_position,
        )

    return F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(tokens) + k - 2, F.lit(0))), build_entry
    )


def _build_hash_ring(kmers: Column) -> Column:
    """Rehash each entry with its number of earlier occurrences and sort the result."""

    def rehash_entries(sorted_kmers: Column) -> Column:
        def rehash(entry: Column, i: Column) -> Column:
            is_repeat = _entry_hash(F.get(sorted_kmers, i - 1)) == _entry_hash(entry)
            occurrence = F.when(
                is_repeat, i - count_less_than(sorted_kmers, _entry_hash(entry))
            ).otherwise(0)
            return _pack_entry(
                F.xxhash64(_entry_hash(entry), occurrence), _entry_position(entry)
            )

        return F.transform(sorted_kmers, rehash)

    return F.sort_array(let(F.sort_array(kmers), rehash_entries))


def _pack_entry(hash_value: Column, position: Column) -> Column:
    return _entry_hash(hash_value).bitwiseOR(position)


def _entry_hash(entry: Column) -> Column:
    return entry.bitwiseAND(~_POSITION_MASK)


def _entry_position(entry: Column) -> Column:
    return entry.bitwiseAND(_POSITION_MASK)
