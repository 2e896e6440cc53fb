"""Graph algorithms implemented as iterative joins. They run to convergence and tolerate cycles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    every,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from shelftally.operators.joins import lookup_join
from shelftally.operators.merge import union_all
from shelftally.session import materialize

_HOPS_PER_PASS = 8


def shortest_paths(
    seeds: DataFrame, edges: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Find each reachable ``node`` and its ``distance`` from the seeds by breadth-first search.

    ``edges`` are directed from ``node`` to ``next_node``, and the ``scope`` columns of both inputs
    identify independent graphs. Any additional columns in ``seeds`` identify independent searches.
    Null nodes are ignored. Each pass runs several hops because materializing costs more than a hop.
    A pass expands each node once and materializes only nodes that no earlier pass visited.
    """
    key_cols = [*(name for name in seeds.columns if name != "node"), "node"]
    adjacency = materialize(_with_self_loops(seeds, edges, scope))
    passes = []
    reached = seeds.withColumns({"distance": lit(0), "is_new": lit(True)})
    while True:
        for _ in range(_HOPS_PER_PASS):
            reached = _expand_frontier(
                reached.join(adjacency, [*scope, "node"]), key_cols
            )
        new_nodes = (
            reached.join(union_all(passes), key_cols, "left_anti")
            if passes
            else reached
        )
        passes.append(materialize(new_nodes))
        reached = passes[-1].filter("is_new")
        if reached.isEmpty():
            return union_all(passes).drop("is_new")


def _with_self_loops(
    seeds: DataFrame, edges: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return the distinct edges plus a self-loop per node, so each hop retains visited nodes."""
    edges_with_loops = edges.select(
        *scope, explode(array("node", "next_node")), "next_node"
    )
    seed_loops = seeds.select(*scope, "node", col("node").alias("next_node"))
    return seed_loops.union(edges_with_loops).dropna().distinct()


def _expand_frontier(edges: DataFrame, key_cols: list[str]) -> DataFrame:
    """Advance the frontier by one hop. A node is new unless also reached via its self-loop."""
    is_hop = col("next_node") != col("node")
    distance = F.min(col("distance") + is_hop.cast("int")).alias("distance")
    active_edges = edges.filter(col("is_new") | ~is_hop)
    by_destination = active_edges.groupBy(
        *key_cols[:-1], col("next_node").alias("node")
    )
    return by_destination.agg(distance, every(is_hop).alias("is_new"))


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label every ``node`` with the smallest node of its ``component``.

    ``input_edges`` has two node columns; a node with only a self-loop is its own component. Uses
    the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). Long chains shrink geometrically, and no step collects a
    node's adjacency list.
    """
    node_cols = input_edges.columns
    pairs = materialize(
        input_edges.select(
            greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
        ).distinct()
    )
    edges = pairs.filter(col("high") != col("low"))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    nodes = pairs.select(explode(array("high", "low")).alias("node"))
    candidates = nodes.select("node", col("node").alias("low")).union(
        edges.select("high", "low")
    )
    return candidates.groupBy("node").agg(F.min("low").alias("component"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, "low").select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, _find_min_neighbours(edges), "high", "inner")
    return joined.select(child.alias("high"), col("smallest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("hangs", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("hangs").alias("hangs"), count("*").alias("degree")
    )
    return nodes.filter((col("hangs") == 1) & (col("degree") > 1)).isEmpty()
