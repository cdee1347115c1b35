"""Connected components of a graph given as edges, for graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.texts import saved


def _hung_on_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang each node's neighbours on the smallest node among them and itself.

    With ``larger_only`` a node moves its larger neighbours, else its smaller
    ones and itself.  The minimum is aggregated before it meets the neighbours,
    so a node with very many of them is never gathered in one place.
    """
    if larger_only:
        ways = edges.union(edges.select("b", "a")).toDF("node", "other")
    else:
        ways = edges.toDF("node", "other")
    least = ways.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    moved = ways.join(least, "node")
    if larger_only:
        moved = moved.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("other").alias("a"), F.col("least").alias("b")).union(least.toDF("a", "b"))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest reachable node) for every node of an edge.

    ``edges`` has two long columns.  Alternates between hanging larger and
    smaller neighbours on a node's minimum until every component is a star
    around its smallest node; the number of rounds grows with the logarithm of
    the longest path.  Each round is written to the shared folder.
    """
    edges = edges.toDF("a", "b").where("a != b")
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = edges.agg(F.count("*"), F.sum(F.hash("a", "b"))).first()
    while state[0]:
        edges = saved(_hung_on_smallest(_hung_on_smallest(edges, True), False), "edges")
        before, state = state, edges.agg(F.count("*"), F.sum(F.hash("a", "b"))).first()
        if before == state:
            break
    return edges.toDF("node", "component").union(edges.select("b", "b").distinct())
