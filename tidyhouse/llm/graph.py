"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyhouse.llm.staging import stage


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """Link all larger neighbours of each node, and smaller ones with the node itself, to its smallest neighbour.

    Each node's neighbours enter only a minimum and a join, never one list.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
    down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    low = down.groupBy("a").agg(F.min("b").alias("m"))
    small = down.join(low, "a")
    return (
        small.select("a", F.col("m").alias("b"))
        .unionByName(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
        .distinct()
    )


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``edges(a, b)``; a component is named by its smallest node.

    Alternates links to the smallest neighbour until every component is a star;
    the number of rounds grows with the logarithm of the longest chain.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stage(edges, "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        edges = stage(_toward_smallest(edges), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
