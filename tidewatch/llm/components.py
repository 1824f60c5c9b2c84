"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Each round links every node's larger neighbours to its smallest one, then
    its smaller neighbours likewise, until all links point at a component's
    smallest node.  The number of rounds grows with the logarithm of the
    longest chain; a node with very many neighbours costs one grouped minimum,
    which Spark combines before the shuffle.
    """
    links = links.where("a <> b").select("a", "b")
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
                                              .alias("a"), F.col("m").alias("b")))
        turned = stored(small.where("a <> b").distinct(), "links")
        # done when every node has one link and none of the linked-to nodes links on
        parents = turned.select(F.col("b").alias("a")).distinct()
        state = (turned.groupBy("a").agg(F.count("b").alias("n")).join(parents.withColumn("on", F.lit(1)), "a", "left")
                 .agg(F.count(F.when((F.col("n") > 1) | F.col("on").isNotNull(), 1)).alias("open")).first())
        links = turned
        if not state["open"]:
            roots = links.select(F.col("b").alias("node")).distinct()
            return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(roots.select("node", F.col("node").alias("component"))))
