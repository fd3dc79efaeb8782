"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.operators.common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a, b), the smallest node it is connected to.

    Returns node and component.  Two steps alternate until nothing changes:
    every node hands its smallest neighbour first to its larger neighbours,
    then to its smaller ones.  Each round shortens all paths, so few are
    needed, and the table never holds more links than at the start.  A node
    with very many links only needs their minimum.
    """
    links = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(
            "a", F.least("a", "low").alias("low"))
        outward = (both.join(lowest, "a").where("b > a")
                   .select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct()
        lowest = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
        links = materialize(inward.select("l.a", "l.b").where("a <> b").distinct())
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
