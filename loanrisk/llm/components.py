"""Connected components of an undirected graph by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: node and root, one node of its component.

    In each round every node moves to the neighbour (or itself) with the smallest
    random number of the round, and edges follow.  Long chains and stars alike
    shrink by a constant factor per round, so a few rounds leave no edge.
    """
    edges = stored(edges.select(F.col(edges.columns[0]).alias("a"), F.col(edges.columns[1]).alias("b")), "edges")
    roots = None
    turn = 0
    while roots is None or not edges.isEmpty():
        draw = lambda node: F.struct(F.xxhash64(node, F.lit(turn)).alias("draw"), F.col(node).alias("to"))
        both = edges.select(F.col("a").alias("node"), draw("b").alias("near"))
        both = both.union(edges.select(F.col("b"), draw("a")))
        moves = both.groupBy("node").agg(F.min("near").alias("near"))
        own = F.struct(F.xxhash64("node", F.lit(turn)).alias("draw"), F.col("node").alias("to"))
        moves = stored(moves.select("node", F.least("near", own)["to"].alias("to")), "moves")
        edges = edges.join(moves.select(F.col("node").alias("a"), F.col("to").alias("c")), "a")
        edges = edges.join(moves.select(F.col("node").alias("b"), F.col("to").alias("d")), "b")
        edges = stored(edges.where("c <> d").select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct(), "edges")
        if roots is None:
            roots = moves.withColumnRenamed("to", "root")
        else:
            step = moves.select(F.col("node").alias("root"), "to")
            roots = stored(roots.join(step, "root", "left").select("node", F.coalesce("to", "root").alias("root")), "roots")
        turn += 1
    return roots
