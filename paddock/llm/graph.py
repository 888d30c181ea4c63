"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, work: str) -> DataFrame:
    """``node, root`` for each node of ``links (a, b)``; the root is the smallest node it reaches.

    Rounds of star contraction: each node's larger neighbours, then its smaller ones, are tied to
    the smallest node around it, until every link points at a root. A round is a few aggregations
    and joins on plain keys, written below ``work``; the number of rounds grows with the logarithm
    of the longest chain.
    """
    spark = links.sparkSession

    def table(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    def tied(edges: DataFrame) -> DataFrame:
        """Tie each ``b`` next to an ``a`` to the smallest node around that ``a``."""
        least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        return edges.join(least, "a")

    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = table(links.distinct(), "links-0")
    before, number = None, 0
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        before, number = state, number + 1
        both = links.union(links.select("b", "a"))
        larger = tied(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.union(tied(both).filter("a > least").select("a", "least")).distinct()
        smaller = tied(larger)
        links = table(smaller.select("a", "least").union(smaller.select("b", "least"))
                      .toDF("a", "b").filter("a <> b").distinct(), f"links-{number}")
