"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a long, b long) with its component.

    Returns (node, component); each component is named by one of its nodes.
    In each round every node joins its smallest neighbour, if that is smaller,
    and the edges move to the joined nodes. Edges within one node go, so each
    round has at most half the nodes of the last. Tables of each round are
    written to the shared folder, so lost executors cost one round at most.
    Null ends and empty tables give no nodes.
    """
    pair = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(edges.where("a is not null and b is not null and a != b").select(*pair).distinct(), "edges")
    names = edges.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    first = True
    while not edges.isEmpty():
        ends = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).union(edges.select("b", "a"))
        joined = ends.groupBy("node").agg(F.min("near").alias("near")).select("node", F.least("node", "near").alias("component"))
        joined = stored(joined, "joined-nodes")
        if first:
            names, first = joined, False
        else:
            moved = joined.select(F.col("node").alias("component"), F.col("component").alias("to"))
            names = stored(names.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component")), "components")
        for end in ("a", "b"):
            edges = edges.join(joined.select(F.col("node").alias(end), F.col("component").alias("to")), end).drop(end).withColumnRenamed("to", end)
        edges = stored(edges.where("a != b").select(*pair).distinct(), "edges")
    return names
