"""Iterative graph algorithms built from joins and aggregations, with periodic checkpointing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions import kernels
from airstate.operators.skew import MAX_ROWS_PER_KEY, MAX_SHARDS, salted_join
from airstate.session import materialize

STEPS_PER_CHECKPOINT = 5
LINKS_PER_OUTLET = MAX_ROWS_PER_KEY


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The iteration count is logarithmic in the longest path length.
    Between iterations, each task applies path compression locally, which avoids most of them.
    """
    parent_edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    while True:
        distinct_edges = parent_edges.filter(F.col("node") != F.col("root")).distinct()
        parent_edges = materialize(
            distinct_edges.mapInArrow(kernels.shortcut_links, distinct_edges.schema)
        )
        if _is_star_forest(parent_edges):
            return parent_edges
        parent_edges = _small_star(materialize(_large_star(parent_edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one root and is not itself a root."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbour of its root."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = salted_join(edges, min_roots, ["root"], "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its other roots to its smallest root."""
    joined = salted_join(edges, _min_root_per_node(edges), ["node"])
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("least").alias("root"))


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each ``node`` in a forest to the root of its tree, given its parent in ``root``.

    A root is its own parent. Uses pointer jumping, which halves every path on each iteration.
    """
    edges = materialize(edges)
    while True:
        grandparents = edges.select(
            F.col("node").alias("root"), F.col("root").alias("onward")
        )
        joined = materialize(salted_join(edges, grandparents, ["root"]))
        edges = joined.select("node", F.col("onward").alias("root"))
        if joined.filter(F.col("root") != F.col("onward")).isEmpty():
            return edges


def _extract_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a directed graph, flagged ``is_sink`` if it has no outgoing edges."""
    endpoints = edges.select(
        F.posexplode(F.array("source", "target")).alias("side", "node")
    )
    return endpoints.groupBy("node").agg((F.min("side") == 1).alias("is_sink"))


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` in a weighted directed graph.

    Expects one ``weight`` per ``source`` and ``target``, and non-negative integer node ids. Rank
    from teleportation and sinks is pooled in a virtual node, so each iteration is a single join and
    sum. The pool is redistributed uniformly through shards with negative ids, each of which holds a
    subset of its outgoing edges.
    """
    virtual_node = F.lit(-1).cast("long")
    nodes = materialize(_extract_nodes(edges))
    num_nodes = max(nodes.count(), 1)
    uniform_prob = F.lit(1 / num_nodes)
    num_shards = min(-(-num_nodes // LINKS_PER_OUTLET), MAX_SHARDS)
    teleport_prob = F.when(F.col("is_sink"), 1.0).otherwise(1 - damping)

    out_weight = F.sum("weight").over(Window.partitionBy("source"))
    edge_prob = (damping * F.col("weight") / out_weight).alias("share")
    shard_id = virtual_node - F.pmod(F.xxhash64("node"), F.lit(num_shards))
    transitions = edges.select("source", "target", edge_prob)
    transitions = transitions.union(nodes.select(shard_id, "node", uniform_prob))
    teleport_edges = (
        transitions.join(nodes, F.col("target") == F.col("node"))
        .groupBy("source", virtual_node.alias("target"))
        .agg(F.sum(F.col("share") * teleport_prob))
    )
    transitions = materialize(transitions.union(teleport_edges).repartition("source"))

    scores = nodes.select("node", uniform_prob.alias("score"))
    scores = scores.union(
        nodes.groupBy(virtual_node).agg(F.sum(uniform_prob * teleport_prob))
    )
    for step in range(1, iterations + 1):
        if num_shards > 1:
            last_id = F.when(F.col("node") == virtual_node, -num_shards).otherwise(
                F.col("node")
            )
            scores = scores.withColumn("node", F.explode(F.sequence("node", last_id)))
        scores = (
            transitions.join(
                scores.hint("shuffle_hash"), F.col("source") == F.col("node")
            )
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum(F.col("score") * F.col("share")).alias("score"))
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores.filter(F.col("node") != virtual_node)


def hop_counts(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from any start node to each ``node``, or null if unreachable.

    Runs a breadth-first search until the frontier is empty. Every node gets a zero-cost self-loop,
    which carries visited nodes through the same join as the frontier.
    """
    nodes = _extract_nodes(edges).select("node")
    transitions = edges.select("source", "target", F.lit(1).alias("cost"))
    transitions = materialize(
        transitions.union(nodes.select("node", "node", F.lit(0))).repartition("source")
    )

    visited = start_nodes.select("node", F.lit(0).alias("hops"))
    depth = 0
    while True:
        for _ in range(STEPS_PER_CHECKPOINT):
            should_traverse = (F.col("cost") == 0) | (F.col("hops") == depth)
            visited = (
                transitions.join(
                    visited.hint("shuffle_hash"), F.col("source") == F.col("node")
                )
                .filter(should_traverse)
                .groupBy(F.col("target").alias("node"))
                .agg(F.min(F.col("hops") + F.col("cost")).alias("hops"))
            )
            depth += 1
        visited = materialize(visited)
        if visited.filter(F.col("hops") == depth).isEmpty():
            return nodes.join(visited, "node", "left")
