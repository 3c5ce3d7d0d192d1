"""Connected components of a graph given as links between longs, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.common import written


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node on a link ``a, b``.

    Alternates two steps until every node hangs on the smallest one of its
    component: each node's larger neighbours move to its smallest neighbour,
    then its smaller neighbours do. The rounds needed grow with the logarithm
    of the graph's size, and each reads the table that the one before wrote.
    """
    edges = written(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
                    .filter("node != to").distinct(), "links")
    state = _digest(edges)
    while True:
        edges = written(_small_star(_large_star(edges)), "links")
        before, state = state, _digest(edges)
        if state == before:
            return edges.select("node", F.col("to").alias("component")) \
                .union(edges.select("to", "to").distinct())


def _digest(edges: DataFrame) -> tuple:
    """Number and hash sum of the edges, which stay the same only when no edge moves."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours are linked to its smallest neighbour, or to itself if it is smaller."""
    both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = both.groupBy("node").agg(F.min("to").alias("least")) \
        .select(F.col("node").alias("centre"), F.least("node", "least").alias("least"))
    return both.join(least, F.col("node") == F.col("centre")).filter("to > node") \
        .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours are linked to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("to").alias("least")).withColumnRenamed("node", "centre")
    moved = edges.join(least, F.col("node") == F.col("centre")).filter("to != least") \
        .select(F.col("to").alias("node"), F.col("least").alias("to"))
    return moved.union(least.select("centre", "least")).distinct()
