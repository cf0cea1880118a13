"""Graph algorithms built on iterative joins. Each iteration is materialized to shared storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.operators.joins import lookup
from civiclake.workspace import materialize, materialize_and_measure


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the minimum node in its component.

    Root nodes have no row of their own. Uses the alternating large-star and small-star algorithm
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge count never
    grows, and the number of iterations is logarithmic in the path length.
    """
    edges = edge_list.toDF("a", "b").filter("a <> b")
    edges = edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    edges = materialize(edges.distinct(), "stars")
    changed = True
    while changed:
        edges, changed = materialize_and_measure(
            _small_star(_large_star(edges.select("node", "root"))),
            "stars",
            F.count_if("moved"),
        )
    return edges.select("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour."""
    root_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup(edges, root_neighbours, ["root"]).selectExpr(
        "node", "coalesce(least, root) AS root", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour only."""
    return (
        lookup(edges, _min_neighbours(edges), ["node"])
        .selectExpr(
            "IF(root = least, node, root) AS node",
            "least AS root",
            "moved OR root <> least AS moved",
        )
        .groupBy("node", "root")
        .agg(F.max("moved").alias("moved"))
    )


def nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the nearest target for each `node` that can reach one along the (from, to) `edges`.

    Returns `hops` and `target`, breaking ties by the smallest target. Runs a multi-source
    breadth-first search backwards from the targets, one hop per iteration, until it finds no
    new nodes.
    """
    edges = materialize(edges.toDF("from", "node").distinct(), "edges")
    visited = targets.toDF("node").selectExpr("node", "0 AS hops", "node AS target")
    frontier, hops, has_new_nodes = visited, 0, True
    while has_new_nodes:
        hops += 1
        incoming_edges = lookup(edges, frontier, ["node"], "inner")
        nearest = (
            visited.union(incoming_edges.selectExpr("`from`", "hops + 1", "target"))
            .groupBy("node")
            .agg(F.min(F.struct("hops", "target")).alias("nearest"))
            .select("node", "nearest.*")
        )
        is_new = F.col("hops") == hops
        visited, has_new_nodes = materialize_and_measure(
            nearest, "reached", F.count_if(is_new)
        )
        frontier = visited.filter(is_new)
    return visited
