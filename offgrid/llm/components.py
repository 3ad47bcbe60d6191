"""Connected components of a link table, by alternating star contraction on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offgrid.llm.common import stored


def _stars(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node it knows; links are (a, b) with a > b."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _fold(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    up = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return up.union(least.select("a", F.col("m").alias("b"))).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (two long columns a, b) that is not its component's smallest.

    Each round is stored, so neither the links nor the plan pile up; rounds grow with the logarithm of
    the longest chain. A node with very many links costs one aggregate row per task and a join that
    adaptive execution can split. No links give no rows.
    """
    a, b = F.col("a"), F.col("b")
    links = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(a.alias("node"), b.alias("root"))
        links, before = stored(_fold(_stars(links)), "links"), now
