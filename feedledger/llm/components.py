"""Connected components of links held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.llm.tables import stored


def connected(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b) to the least node of its component: (node, component).

    Alternates two steps until nothing changes: each node's larger neighbours, then its smaller
    ones, are linked to the least node around it. Long chains halve, and no step gathers a
    component in one place.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        after = stored(small.select("e.*").where("u != v").distinct(), "links")
        # Done when every node has one link, to a node that has none of its own.
        ends = after.select(F.col("u").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
            after.select(F.col("v").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into"))
        )
        ends = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
        if ends.where("out > 1 or out = 1 and into = 1").isEmpty():
            break
        edges = after
    roots = after.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return after.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
