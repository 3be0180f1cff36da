"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.documents import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node of each component, from links (a, b) of comparable nodes.

    Returns node and component for every node that has a link.  Each round
    ties the neighbours of a node to the smallest of them, first the larger
    ones, then the smaller ones; the number of rounds grows with the logarithm
    of a component's size.  A node's neighbours are never gathered in a row.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a != b").distinct())
        new = stored(small, "links")
        # Done when every node but the smallest has one link, to the smallest.
        if new.join(new.select(F.col("a").alias("b")), "b", "left_semi").isEmpty() and \
                new.groupBy("a").count().where("count > 1").isEmpty():
            return new.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                new.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        edges = new
