"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklots.llm.tables import stored


def component_labels(links: DataFrame) -> DataFrame:
    """Rows (node, component): the smallest node that each linked node can reach.

    ``links`` has the columns a and b. Each round points every node's larger
    neighbours, then its smaller ones, to the smallest it knows (large-star and
    small-star), until every component is a star. Rounds grow with the logarithm
    of the number of nodes; each ends in a stored table.
    """
    stars = stored(links.where("a != b").select("a", "b").distinct(), "links")
    before = None
    while True:
        both = stars.select("a", "b").union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        stars = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = stars.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        stars = stored(
            down.join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", "least"))
            .where("a != b")
            .distinct(),
            "links",
        )
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
