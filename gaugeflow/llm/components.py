"""Connected components of a large graph, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (a, b); component is its smallest node.

    Each round ties the larger neighbours of every node, and then the smaller
    ones, to the smallest node among them. The links of a component become a
    star around its smallest node after about log(n) rounds. Minima are taken
    by aggregates with partial sums and joined back, so a node with very many
    links is never gathered in one task.
    """
    edges = F.col("a") != F.col("b")
    links = links.where(edges).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, seen = materialize(links, "links"), None
    while (state := tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())) != seen:
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = materialize(larger.where(edges).distinct(), "links")
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        smaller = smaller.where(edges).unionByName(least.select("a", F.col("low").alias("b")))
        links = materialize(smaller.distinct(), "links")
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
