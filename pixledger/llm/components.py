"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixledger.sources.workspace import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every other node.

    ``links`` has two columns of one type. Each round points every node's
    neighbours at the smallest node near it, first the larger neighbours, then
    the smaller ones, until nothing moves; the number of rounds grows with the
    logarithm of a component's diameter. Smallest neighbours are found by
    aggregation, so a node with very many links is never collected, and every
    round is written to the checkpoint folder.
    """
    shared_root(links.sparkSession)
    a, b = links.columns[:2]
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct().checkpoint())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        nearest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        # Larger neighbours of a node point at its smallest neighbour.
        edges = (edges.select(F.col("root").alias("near"), "node").join(nearest.withColumnRenamed("node", "near"), "near")
                 .select("node", F.col("low").alias("root")).distinct())
        # A node and its smaller neighbours point at the smallest of them.
        lowest = edges.groupBy("node").agg(F.min("root").alias("low"))
        moved = edges.join(lowest, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = moved.unionByName(lowest.select("node", F.col("low").alias("root"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now
