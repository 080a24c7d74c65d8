"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration assigns random node priorities, partitions edges by their higher-priority endpoint, and
contracts connected nodes within each task. Only edges between these local components are passed to the
next iteration, so the graph shrinks by a constant factor each time, regardless of its diameter. The
edges of a high-degree node are split across tasks like any other skewed partition.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, xxhash64

from starloom.operators.joins import lookup
from starloom.shipping import register_module_by_value
from starloom.storage.workspace import materialize

register_module_by_value(__name__)

# Number of Arrow batches merged at once: one million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge to another node.

    The component ID is one of its nodes, not necessarily the smallest.
    """
    active_edges = (
        edges.select(col(src_col).alias("a"), col(dst_col).alias("b"))
        .where("a <> b")
        .distinct()
    )
    parent_maps = []
    for iteration in count():
        # A node has at most one row per chunk, so this window stays small even for high-degree nodes.
        min_root = F.min(struct(xxhash64("root", lit(iteration)), "root")).over(
            Window.partitionBy("node")
        )
        roots = materialize(
            _find_local_roots(active_edges, iteration).withColumn(
                "parent", min_root["root"]
            ),
            "components",
        )
        parent_maps.append(
            roots.where("root = parent").select("node", "parent").distinct()
        )
        active_edges = roots.selectExpr("root AS a", "parent AS b").where("a <> b")
        if active_edges.isEmpty():
            break
        active_edges = active_edges.distinct()

    components = parent_maps.pop().withColumnRenamed("parent", "component")
    for parent_map in reversed(parent_maps):
        resolved_df = lookup(parent_map, components, {"parent": "node"}, ["component"])
        components = resolved_df.selectExpr(
            "node", "coalesce(component, parent) AS component"
        )
    return components


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-priority node it is connected to within each chunk of edges."""
    node_type = dict(edges.dtypes)["a"]
    return (
        edges.selectExpr(
            "a",
            "b",
            f"xxhash64(a, {seed}) AS a_priority",
            f"xxhash64(b, {seed}) AS b_priority",
        )
        .withColumn("owner", greatest("a_priority", "b_priority"))
        .hint("rebalance", "owner")
        # Sort so that a retried task produces the same chunks.
        .sortWithinPartitions("owner", "a", "b")
        .mapInPandas(_merge_chunks, f"node {node_type}, root {node_type}")
    )


def _merge_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Index each chunk's nodes by priority and map them to the lowest-priority node in their component."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pd.concat(chunk)
        endpoints = np.concatenate([edges["a"], edges["b"]])
        priorities = np.concatenate([edges["a_priority"], edges["b_priority"]])
        nodes = pd.Index(pd.unique(endpoints[np.argsort(priorities, kind="stable")]))
        src, dst = np.split(nodes.get_indexer(endpoints), 2)
        yield pd.DataFrame(
            {"node": nodes, "root": nodes[_union_find(src, dst, len(nodes))]}
        )


def _union_find(src: np.ndarray, dst: np.ndarray, node_count: int) -> np.ndarray:
    """Run vectorized union-find: link each edge's higher root to its lower root, then apply path compression."""
    roots = np.arange(node_count)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
