"""Connected components of link tables, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.stage import materialize


def _with_lowest(edges: DataFrame, lowest: Column) -> DataFrame:
    """Edges with ``low``, the ``lowest`` value of all edges at their node ``a``.

    A node's edges are spread over 64 parts by their other end, and the result is copied to the parts that the node has. So
    a node with very many edges is never gathered in one task, and the copies are never more than the edges.
    """
    spread = edges.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(64)).cast("int"))
    nodes = spread.groupBy("a").agg(lowest.alias("low"), F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), "part")).alias("parts"))
    copies = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda part: F.getbit("parts", part) == 1)
    return spread.join(nodes.select("a", "low", F.explode(copies).alias("part")), ["a", "part"]).drop("part")


def edge_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach.

    ``edges`` has the two columns ``a`` and ``b`` of any one orderable type. A
    large-star step links each node's larger neighbours to its smallest one; a
    small-star step does so for the smaller ones. Together they settle in a number
    of rounds that grows with the logarithm of the longest chain, and never hold
    more than the given number of edges. Each step finds minima by a partial aggregate
    and a join that spreads each node's edges. Every round is written to the shared
    work folder. Returns ``node, label``, without the nodes that label themselves.
    """
    edges = edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = materialize(edges.distinct(), "graph-edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_lowest(both, F.least(F.min("b"), F.col("a"))).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = materialize(large.where("a != b").distinct(), "graph-edges")
        # Each node keeps its smallest neighbour, and ties its others to it.
        small = _with_lowest(large, F.min("b")).select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        edges = materialize(small.distinct(), "graph-edges")
        # Done when every node points to one label only, and no label points anywhere.
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("points"), F.lit(0).alias("labels")).unionByName(
            edges.select(F.col("b").alias("node"), F.lit(0).alias("points"), F.lit(1).alias("labels")))
        unsettled = ends.groupBy("node").agg(F.sum("points").alias("points"), F.max("labels").alias("labels")).where("points + labels > 1")
        if unsettled.limit(1).count() == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))


def connected_components(nodes: DataFrame, links: DataFrame, node: str, link: str) -> DataFrame:
    """Label every node with the smallest node id reachable through shared links.

    ``nodes`` has one column ``node``; ``links`` has ``node`` and ``link`` columns
    (for instance entry and invoice). Two nodes are connected when they share a
    link value, transitively. Each link value ties its nodes to its smallest one,
    which gives as many edges as ``links`` has rows, and ``edge_components`` does the
    rest. Returns ``node, label``.
    """
    known = materialize(links.select(node, link).where(F.col(node).isNotNull() & F.col(link).isNotNull()).distinct(),
                        "graph-links")
    hubs = known.groupBy(link).agg(F.min(node).alias("b"))
    found = edge_components(known.join(hubs, link).select(F.col(node).alias("a"), "b"))
    return (nodes.select(node).distinct().join(found.withColumnRenamed("node", node), node, "left")
            .select(node, F.coalesce("label", node).alias("label")))
