"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.sources.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 5


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute PageRank over `edges`, which has `source`, `target` and a positive `weight`.

    Returns each `node` with its total `sent` and `received` weight and its `score` after
    `iterations`. Scores are initialized uniformly. Teleportation mass and the scores of dangling
    nodes are redistributed uniformly through one virtual node, so each iteration is a single join
    and aggregation.
    """
    edges = materialize(edges.select("source", "target", "weight"), "edges")
    nodes = materialize(_sum_node_weights(edges), "nodes")
    transitions = materialize(_build_transitions(edges, nodes, damping), "moves")

    join_condition = F.col("node").eqNullSafe(F.col("source"))
    incoming_score = F.sum(F.col("score") * F.col("share"))
    scores = (
        transitions.filter(F.isnull("source"))
        .select("target", "share")
        .toDF("node", "score")
    )
    for iteration in range(1, iterations + 1):
        scores = (
            scores.join(transitions, join_condition)
            .groupBy("target")
            .agg(incoming_score)
        )
        scores = scores.toDF("node", "score")
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores, "scores")
    return scores.join(nodes, "node")


def _sum_node_weights(edges: DataFrame) -> DataFrame:
    weight, zero = F.col("weight"), F.lit(0)
    endpoints = edges.select("source", weight, zero).union(
        edges.select("target", zero, weight)
    )
    return (
        endpoints.toDF("node", "sent", "received")
        .groupBy("node")
        .agg(F.sum("sent").alias("sent"), F.sum("received").alias("received"))
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Compute the transition weight (`share`) per source and target. Null is the virtual node."""
    virtual_node = F.lit(None)
    edge_transitions = edges.join(
        nodes.withColumnRenamed("node", "source"), "source"
    ).select(
        "source", "target", (damping * F.col("weight") / F.col("sent")).alias("share")
    )
    to_nodes = edge_transitions.union(
        nodes.select(virtual_node, "node", F.lit(1 / max(nodes.count(), 1)))
    )
    # In the same iteration, the virtual node receives the mass a target won't pass along its edges.
    teleport_probability = F.when(F.col("sent") > 0, 1 - damping).otherwise(1.0)
    to_virtual_node = (
        to_nodes.join(nodes.withColumnRenamed("node", "target"), "target")
        .groupBy("source")
        .agg(virtual_node, F.sum(F.col("share") * teleport_probability))
    )
    return to_nodes.union(to_virtual_node)
