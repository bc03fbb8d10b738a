"""Connected components of a graph that lives in a DataFrame.

Randomised contraction: in every round each node moves to the neighbour (or
itself) with the smallest salted hash, the edges are rewritten to those
targets, and edges inside one target vanish. The order is new in each round,
so long chains shrink by a constant share and the number of rounds grows with
the logarithm of the graph. Rounds are checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (columns ``a``, ``b`` of one type) to the root of
    its component.

    Returns ``node, root``, one row per node that has an edge to another node.
    Self-loops, repeated edges and edges with a null end add nothing.
    """
    edges = _tidy(edges).checkpoint()
    moves: list[DataFrame] = []
    while not edges.isEmpty():
        salt = F.lit(len(moves))
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b", salt).alias("h"), F.col("b").alias("n"))).alias("m"))
        own = F.struct(F.xxhash64("a", salt).alias("h"), F.col("a").alias("n"))
        move = best.select(F.col("a").alias("node"), F.least(own, F.col("m"))["n"].alias("root")).checkpoint()
        moves.append(move)
        edges = _tidy(
            edges.join(move.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
            .join(move.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
            .select(F.col("ra").alias("a"), F.col("rb").alias("b"))
        ).checkpoint()
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = moves.pop()
    while moves:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = moves.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return found.checkpoint()


def _tidy(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
