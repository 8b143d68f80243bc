"""Connected components of a graph given as an edge list with node id columns `a` and `b`."""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.sources.scratch import materialize, materialize_with_count

# Number of edges a task holds in memory, at about 150 bytes each.
EDGES_PER_TASK = 1_000_000
_MIN_TASKS = 4


def build_group_edges(
    df: DataFrame, node_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Connect all nodes in each group using one edge per node rather than one per pair."""
    hubs = df.groupBy(*group_cols).agg(
        F.min(node_col).alias("a"), F.max(node_col).alias("last")
    )
    hubs = materialize(hubs.filter(F.col("a") < F.col("last")).drop("last"), "hubs")
    return df.join(hubs, list(group_cols)).select("a", F.col(node_col).alias("b"))


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add a `component` column that identifies each node's connected component in `edges`.

    Each iteration repartitions the edges evenly, so high-degree nodes cause no skew. Every node is
    mapped to the highest-priority node that any task connects it to, and the graph is contracted
    onto these representatives until no edges remain. Priorities are randomized per iteration, so
    even a long path shrinks by a constant factor each time (Lacki, Mirrokni and Wlodarczyk,
    "Connected components at scale via local contractions", 2018).
    """
    mappings = []
    edges, edge_count = materialize_with_count(_normalize_edges(edges), "links")
    while edge_count:
        num_tasks = max(ceil(edge_count / edges_per_task), _MIN_TASKS)
        mapping = _choose_representatives(edges.repartition(num_tasks), len(mappings))
        mapping = materialize(mapping.coalesce(num_tasks), "leaders")
        mappings.append(mapping)
        contracted = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        ).distinct()
        edges, edge_count = materialize_with_count(
            contracted.coalesce(num_tasks), "links"
        )

    labelled = df.withColumn("component", F.col(node_col).cast("long"))
    if not mappings:
        return labelled
    mapping = mappings.pop()
    for prev_mapping in reversed(mappings):
        composed = _relabel_nodes(prev_mapping, "leader", mapping)
        mapping = materialize(
            composed.repartition(len(prev_mapping.inputFiles())), "leaders"
        )
    return _relabel_nodes(labelled, "component", mapping)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and orient each edge from the lower node id to the higher."""
    without_loops = edges.filter(F.col("a") != F.col("b"))
    return without_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each `node` to a `leader`, the lowest-hash node reachable within any one partition."""

    # Nested so that it is pickled by value and executors don't need the package installed.
    def find_local_components(batches):
        arrays = [np.column_stack(batch.columns) for batch in batches]
        if not arrays:
            return
        nodes, hashes = np.hsplit(np.concatenate(arrays), 2)
        # The hash is collision-free for 64-bit ids, so it uniquely identifies a node.
        hashes, indices, inverse = np.unique(
            hashes.ravel(), return_index=True, return_inverse=True
        )
        nodes = nodes.ravel()[indices]
        a, b = inverse.reshape(-1, 2).T
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[root], "merit": hashes[root]}
        )

    endpoints = [F.col(name).cast("long") for name in ("a", "b")]
    return (
        edges.select(
            *endpoints, *(F.xxhash64(F.lit(iteration), col) for col in endpoints)
        )
        .toDF("a", "b", "merit_of_a", "merit_of_b")
        .mapInArrow(find_local_components, "node long, leader long, merit long")
        .groupBy("node")
        .agg(F.min_by("leader", "merit").alias("leader"))
    )


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its representative, if `mapping` has one."""
    joined = df.join(mapping.toDF(node_col, "_leader"), node_col, "left")
    return joined.withColumn(node_col, F.coalesce("_leader", node_col)).select(
        *df.columns
    )
