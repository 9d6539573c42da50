"""Link 64-bit fingerprints within a small Hamming distance using multi-index hashing (Norouzi et al., 2012).

Two fingerprints within distance d differ by at most d // 2 bits in at least one of their halves. Each half therefore
gets a hash table, each fingerprint probes it with the Hamming ball around its own half, and candidates are verified
on all 64 bits. Oversized cells (hash buckets) are re-indexed recursively on the halves of their remaining bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelabels.operators.components import find_component_roots
from sitelabels.operators.hot_groups import join_group_summary
from sitelabels.sources.workspace import materialize

# A cell holds the fingerprints that match `fixed_bits` outside the range of free bits starting at `free_from`.
_CELL_KEYS = ["free_from", "fixed_bits"]


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_cell_size: int
) -> DataFrame:
    """Return edges from `node` to a smaller `other` that give the same connected components as all matching pairs.

    Each batch of edges is contracted locally to star graphs, so a dense cluster does not emit all of its pairs.

    Args:
        fingerprints: Distinct values of `fingerprint`.
        max_cell_size: Maximum number of entries fetched per probe. Affects performance only, never the result.
    """
    entries = probes = fingerprints.selectExpr(
        "fingerprint", "0 AS free_from", "0L AS fixed_bits"
    )
    candidate_dfs = []
    for width in (32, 16, 8, 4, 2, 1):
        entries, probes = _expand_half_probes(entries, width, 0), _expand_half_probes(
            probes, width, max_distance // 2
        )
        if width == 32:
            # Matches are symmetric, so only the fingerprint with the larger half needs to probe for the other.
            probes = probes.filter(
                "fixed_bits <= fingerprint & shiftleft(4294967295L, 32 - free_from)"
            )
        cell_sizes = entries.groupBy(*_CELL_KEYS).count()
        hot_cells = materialize(
            cell_sizes.filter(F.col("count") > max(max_cell_size, 2)).select(
                *_CELL_KEYS
            )
        )
        cells = (
            entries.join(hot_cells, _CELL_KEYS, "anti")
            .groupBy(*_CELL_KEYS)
            .agg(F.collect_list("fingerprint").alias("others"))
        )
        candidate_dfs.append(join_group_summary(probes, cells, _CELL_KEYS))
        if hot_cells.isEmpty():
            break
        entries, probes = (
            materialize(df.join(hot_cells, _CELL_KEYS, "semi"))
            for df in (entries, probes)
        )

    neighbors = F.filter(
        "others",
        lambda other: F.bit_count(other.bitwiseXOR(F.col("fingerprint")))
        <= max_distance,
    )
    candidates = reduce(DataFrame.unionByName, candidate_dfs).filter(
        "others != array(fingerprint)"
    )
    return candidates.select("fingerprint", neighbors.alias("others")).mapInArrow(
        _contract_edges, "node long, other long"
    )


def _expand_half_probes(df: DataFrame, width: int, radius: int) -> DataFrame:
    """For each half of the free bits, emit one row per value within Hamming distance `radius` of that half."""
    flip_positions = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    )
    flip_masks_sql = ", ".join(
        f"{sum(1 << bit for bit in bits)}L" for bits in flip_positions
    )
    halves = df.selectExpr("*", f"explode(array(0, {width})) AS half")
    half_value_sql = f"shiftright(fingerprint, free_from + half) & {(1 << width) - 1}L"
    return halves.selectExpr(
        "*", f"explode(array({flip_masks_sql})) AS flip"
    ).selectExpr(
        "fingerprint",
        f"fixed_bits | shiftleft(({half_value_sql}) ^ flip, free_from + half) AS fixed_bits",
        f"free_from + {width} - half AS free_from",
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sources = batch["fingerprint"].take(pc.list_parent_indices(batch["others"]))
        nodes, roots = find_component_roots(
            sources.to_numpy(), batch["others"].flatten().to_numpy()
        )
        yield pa.record_batch({"node": nodes, "other": roots}).filter(nodes != roots)
