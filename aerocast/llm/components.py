"""Connected components of an edge list, by repeated contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.session import cut_lineage


def _priority(node: str, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), node).alias("p"), F.col(node).alias("to"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the undirected ``edges`` (columns ``a``, ``b``; equal types).

    In each round every node joins the neighbour with the smallest random priority, and the edges
    are rewritten between those neighbours; the edge list shrinks by a constant factor a round,
    whatever its shape. A node with very many neighbours is pre-aggregated before the shuffle, and
    the joins read written tables, so that skewed keys can be split at run time.

    Returns ``node`` and ``component`` (one of the component's nodes), one row per node. Edges with
    a null end and loops link nothing; nodes found only in those are absent. No edges: no rows.
    """
    ends = edges.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    left = cut_lineage(ends.distinct(), "component-edges")
    moves = []
    while not left.isEmpty():
        seed = len(moves)
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = both.groupBy("a").agg(F.min(_priority("b", seed)).alias("best"))
        move = cut_lineage(best.select(F.col("a").alias("node"), F.least("best", _priority("a", seed))["to"].alias("to")),
                           "component-moves")
        moves.append(move)
        left = (left.join(move.withColumnRenamed("node", "a"), "a").select(F.col("to").alias("a2"), "b")
                .join(move.withColumnRenamed("node", "b"), "b").select("a2", F.col("to").alias("b2"))
                .filter("a2 != b2").select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")))
        left = cut_lineage(left.distinct(), "component-edges")
    if not moves:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))

    def follow(later: DataFrame, move: DataFrame) -> DataFrame:
        onward = later.select(F.col("node").alias("to"), F.col("to").alias("end"))
        return move.join(onward, "to", "left").select("node", F.coalesce("end", "to").alias("to"))

    return reduce(follow, reversed(moves)).withColumnRenamed("to", "component")
