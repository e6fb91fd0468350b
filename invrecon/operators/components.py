"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invrecon.session import saved


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node``, ``root`` for every node of ``edges`` (columns ``a``, ``b``, one type).

    ``root`` is the smallest node that can be reached. Rounds alternate two
    steps until the edges stop changing: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Both keep
    the components and turn them into stars, in a number of rounds that grows
    with the logarithm of the graph. Self-loops and repeated edges are
    ignored; a null end drops the edge.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "edges")
    before = None
    for _ in range(max_rounds):
        both = edges.union(edges.select("b", "a"))
        edges = _to_smallest(both, F.col("b") > F.col("a"))
        edges = _to_smallest(edges, F.lit(True), keep_centre=True)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def _to_smallest(edges: DataFrame, moved, keep_centre: bool = False) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` that ``moved`` picks to the smallest of them and ``a``."""
    smallest = saved(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "smallest")
    linked = edges.join(smallest, "a").where(moved).select(F.col("b").alias("a"), F.col("low").alias("b"))
    if keep_centre:
        linked = linked.union(smallest.select("a", "low"))
    return saved(linked.where("a <> b").distinct(), "edges")
