"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelabels.llm import arrays
from sitelabels.llm.documents import (
    DOC_KEY_COLUMNS,
    nest_document,
    identity,
    unnest_document,
    text_or_empty,
)
from sitelabels.llm.hamming_index import find_spanning_edges
from sitelabels.operators.components import contract_stars
from sitelabels.operators.hot_groups import join_group_summary
from sitelabels.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
CELL_LIMIT = 1024
HASH_SEED = 42
SLICE_BYTES = 256 << 10


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash, where each bit is set if it is set in over half of the shingles' XXH64 hashes.

    A shingle is a word n-gram joined by spaces, with ASCII letters lowercased. Repeated shingles count each time.
    A text with fewer than `shingle_words` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    return arrays.apply_arrow_kernel(
        text,
        lambda: lambda texts: _compute_fingerprints(texts, shingle_words),
        "long",
        SLICE_BYTES,
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_limit: int = CELL_LIMIT,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Null, empty and blank texts have fingerprint 0, which is matched like any other. Long texts are hashed in full.
    Duplicate rows get the same result, but sharing an id does not link documents. Empty input gives empty output.

    Returns:
        For each input row, its `doc_id`, `fingerprint` and `component_id`. The component id is the lowest id in the
        group, and is null only if every id in the group is null. Other columns are dropped.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance, cell_limit)
    return grouped.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_limit: int = CELL_LIMIT,
) -> DataFrame:
    """Keep one unchanged row per `group_near_duplicates` group, that of the group's first document.

    If several rows share that document's id and text, a hash of their other columns breaks the tie.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance, cell_limit)
    canonical_keys = grouped.filter(
        "doc_order = first.doc_order AND doc_key = first.doc_key"
    ).select(*DOC_KEY_COLUMNS)
    dedup_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("tie_break")
    tie_break = F.xxhash64(
        F.struct("*").dropFields("text").cast("string"), F.isnull("text")
    ).alias("tie_break")
    deduped = (
        nest_document(docs, *identity(), tie_break)
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter("copy = 1")
    )
    return unnest_document(deduped.join(canonical_keys, DOC_KEY_COLUMNS, "semi"), {})


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, cell_limit: int
) -> DataFrame:
    """Return each row's id, key columns and fingerprint, plus `first`: the keys and id of its group's first document."""
    hashed_docs = materialize(
        docs.select(
            "doc_id",
            *identity(),
            simhash(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    # Deduplicate fingerprints so that any number of copies enters the search as a single row.
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first")
        )
    )
    star_edges = contract_stars(
        find_spanning_edges(fingerprints, max_distance, cell_limit)
    )
    components = fingerprints.join(
        star_edges.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components = components.selectExpr(
        "fingerprint", "first", "coalesce(other, fingerprint) AS root"
    )
    canonical_docs = join_group_summary(
        components.drop("first"),
        components.groupBy("root").agg(F.min("first").alias("first")),
        ["root"],
    )
    return hashed_docs.join(canonical_docs.drop("root"), "fingerprint")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, offsets = arrays.split_words(texts)
    normalized = arrays.join_words(words, offsets[:1], offsets[-1:])[0].as_py().lower()
    word_starts = arrays.sizes_to_offsets(arrays.byte_lengths(words) + 1)

    shingle_counts = np.maximum(
        np.diff(offsets) - shingle_words + 1, np.diff(offsets) > 0
    )
    starts = arrays.concat_ranges(offsets[:-1], offsets[:-1] + shingle_counts)
    ends = np.minimum(starts + shingle_words, np.repeat(offsets[1:], shingle_counts))
    shingles = map(
        normalized.__getitem__,
        map(slice, word_starts[starts].data, (word_starts[ends] - 1).data),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(starts)
    )

    hashes = hashes.view(np.int64)
    shingle_offsets = arrays.sizes_to_offsets(shingle_counts)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(64):
        fingerprints |= (
            2 * arrays.segment_sums((hashes >> bit) & 1, shingle_offsets)
            > shingle_counts
        ).astype(np.int64) << bit
    return pa.array(fingerprints)
