"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdspark.llm.store import stored


def components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """For each node that has a link, the smallest node it can reach: columns (node, component).

    Alternating star steps: every node first hands its larger neighbours to its smallest one, then
    does the same with its smaller neighbours. The number of links never grows, the number of steps
    grows with the logarithm of the longest path, and a node with very many links is reduced by a
    grouped minimum, not gathered in one task. Links with a null end and links of a node to itself
    are left out.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("u").agg(F.min("v").alias("least"))

    def larger(edges: DataFrame) -> DataFrame:
        both = edges.union(edges.select("v", "u"))
        least = smallest(both).select("u", F.least("u", "least").alias("least"))
        return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))

    def smaller(edges: DataFrame) -> DataFrame:
        least = smallest(edges)
        passed = edges.join(least, "u").where("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        return passed.union(least)

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = stored(links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
                   .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") > F.col("v"))).distinct(), "links")
    before, now = None, state(edges)
    while now != before:
        edges = stored(smaller(larger(edges).where("u > v").distinct()).distinct(), "links")
        before, now = now, state(edges)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
