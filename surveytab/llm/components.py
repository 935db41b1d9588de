"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveytab.llm.tables import stored


def _nearest(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest node among them and itself.

    Only the larger neighbours (and the edges towards them), or only the
    smaller ones together with the node, move.
    """
    both = edges.union(edges.select("b", "a")) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.min("a")).alias("least"))
    tied = both.join(least, "a")
    if larger:
        return tied.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    own = least.select("a", F.col("least").alias("b"))
    return tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own).where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node but the smallest ones.

    ``edges`` has two columns. Two steps take turns, each a grouping
    and a join: hang the larger neighbours of each node on its smallest one,
    then the smaller ones. Stars around the smallest nodes remain.
    """
    edges = stored(edges.toDF("a", "b").where("a <> b").distinct(), "links")
    while True:
        edges = stored(_nearest(_nearest(edges, True), False), "links")
        # Done when no node hangs on two others, or on one that hangs itself.
        hanging = edges.groupBy("a").count()
        if hanging.where("count > 1").isEmpty() and edges.join(hanging.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
