"""Connected components of large graphs."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelabels.operators.hot_groups import join_group_summary
from sitelabels.sources.workspace import materialize

_NODE_KEYS = ["facility_id", "node"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` with its `component`, the smallest node id connected to it within its facility.

    Each tile's edges are first contracted in a single task, which resolves all components within one tile. Those
    that cross a tile boundary are merged by star contraction, whose iteration count grows with the logarithm of
    the component size.

    Args:
        edges: `facility_id`, the integer endpoints `node` and `other`, and a `tile` with a bounded number of edges.
    """
    schema = "facility_id long, node long, root long"
    local_roots = materialize(
        edges.groupBy("facility_id", "tile").applyInArrow(_contract_tile, schema)
    )
    # A node appears only in a few neighbouring tiles, so the collected set stays small.
    nodes = local_roots.groupBy(*_NODE_KEYS).agg(
        F.min("root").alias("root"), F.collect_set("root").alias("roots")
    )
    cross_tile_edges = nodes.selectExpr(
        "facility_id", "explode(roots) AS node", "root AS other"
    ).filter("node != other")
    merged_roots = contract_stars(cross_tile_edges, ["facility_id"]).withColumnsRenamed(
        {"node": "root", "other": "merged_root"}
    )
    labelled_nodes = join_group_summary(
        nodes, merged_roots, ["facility_id", "root"], "left"
    )
    return labelled_nodes.selectExpr(
        *_NODE_KEYS, "coalesce(merged_root, root) AS component"
    )


def _contract_tile(edges: pa.Table) -> pa.Table:
    nodes, roots = find_component_roots(
        edges["node"].to_numpy(), edges["other"].to_numpy()
    )
    facility_ids = np.full(len(nodes), edges["facility_id"][0].as_py())
    return pa.table({"facility_id": facility_ids, "node": nodes, "root": roots})


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes in a batch of edges and, for each, the smallest node id in its component."""
    nodes, endpoints = np.unique([src, dst], return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while not np.array_equal(roots[endpoints[0]], roots[endpoints[1]]):
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return nodes, nodes[roots]


def contract_stars(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Rewire edges, directed from a larger `node` to a smaller `other`, to point to their component's smallest node.

    Uses the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014).
    """
    edges = materialize(edges.select(*scope, "node", "other").distinct())
    while not _is_star_forest(edges, scope):
        symmetric_edges = edges.union(edges.select(*scope, "other", "node"))
        large_star = _with_lowest_neighbour(symmetric_edges, scope).filter(
            "other > node"
        )
        edges = materialize(
            large_star.selectExpr(*scope, "other AS node", "lowest AS other").distinct()
        )

        small_star = _with_lowest_neighbour(edges, scope)
        small_star = small_star.selectExpr(
            *scope, "explode(array(node, other)) AS node", "lowest AS other"
        )
        edges = materialize(small_star.filter("node != other").distinct())
    return edges


def _with_lowest_neighbour(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    keys = [*scope, "node"]
    return join_group_summary(
        edges,
        edges.groupBy(*keys).agg(F.expr("min(least(node, other)) AS lowest")),
        keys,
    )


def _is_star_forest(edges: DataFrame, scope: Sequence[str]) -> bool:
    """Return whether no node has multiple outgoing edges, or both an outgoing and an incoming edge."""
    endpoints = edges.selectExpr(
        *scope, "posexplode(array(node, other)) AS (side, node)"
    )
    degrees = endpoints.groupBy(*scope, "node").agg(
        F.expr("count(*) AS edges"), F.expr("bool_or(side = 0) AS points")
    )
    return degrees.filter("points AND edges > 1").isEmpty()
