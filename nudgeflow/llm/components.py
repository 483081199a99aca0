"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nudgeflow.llm.storage import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every linked node; a component is named by its smallest node.

    ``links`` has two columns of node ids. Each round points every neighbour at
    the smallest node seen nearby, until the links form stars around the
    smallest nodes. Only minima are taken per node, so a node with very many
    links is aggregated before it is shuffled.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct()
    edges = stored(edges, "components")
    before = _state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.filter("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        joined = larger.join(smallest, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(joined.union(smallest).distinct(), "components")
        after = _state(edges)
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = after
