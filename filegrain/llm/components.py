"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filegrain.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of ``edges`` (a, b).

    Each pass lets every node join the neighbour that comes first in an order
    drawn anew by hashing, and goes on with the edges between the joined nodes.
    Random orders halve even long chains, so few passes are needed. Every pass
    works with aggregates and joins on single nodes and is written before the
    next starts; a node with very many neighbours is summed up before the shuffle.
    """
    edges = materialize(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                        .distinct(), "edges")
    nodes, turn = None, 0
    while not edges.isEmpty():
        turn += 1
        place = lambda column: F.struct(F.xxhash64(F.lit(turn), column).alias("place"), F.col(column).alias("node"))
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = materialize(both.groupBy("a").agg(F.min(place("b")).alias("first"))
                             .select(F.col("a").alias("node"), F.least(place("a"), "first")["node"].alias("joins")),
                             "joins")
        ends = edges
        for end in ("a", "b"):
            ends = ends.join(joined.select(F.col("node").alias(end), F.col("joins").alias(f"to_{end}")), end)
        if nodes is None:
            nodes = joined.select("node", F.col("joins").alias("group"))
        else:
            nodes = materialize(nodes.join(joined.select(F.col("node").alias("group"), "joins"), "group", "left")
                                .select("node", F.coalesce("joins", "group").alias("group")), "groups")
        edges = materialize(ends.where("to_a <> to_b").select(F.least("to_a", "to_b").alias("a"),
                                                              F.greatest("to_a", "to_b").alias("b")).distinct(), "edges")
    if nodes is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    least = nodes.groupBy("group").agg(F.min("node").alias("component"))
    return nodes.join(least, "group").select("node", "component")
