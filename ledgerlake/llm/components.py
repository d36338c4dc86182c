"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import saved


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)


def connected_components(links: DataFrame) -> DataFrame:
    """``(a, b)``: every linked node but the smallest of its component, and that smallest node.

    ``links`` has two columns of comparable ids in any order; repeated links and
    links of a node with itself are ignored.  Large-star and small-star steps
    alternate until no link changes, which takes few rounds also for long chains.
    """
    x, y = (F.col(c) for c in links.columns)
    edges = saved(links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where("a <> b").distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges
        state = now
        edges = saved(_small_star(_large_star(edges).distinct()).distinct(), "links")
