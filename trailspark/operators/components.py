"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailspark.session import output_root
from trailspark.sources.sinks import new_version, save_and_reload


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): root is the component's smallest node.

    Alternates two steps that only ever need a node's smallest neighbour: larger
    neighbours are moved to it, then smaller ones. The smallest neighbour is a
    partially aggregated minimum, so a node with very many edges gathers nowhere.
    The number of steps grows with the logarithm of the longest chain. Null ends
    and self-loops are ignored; an empty table gives an empty result.
    """
    edges = _saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        outward = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(lowest, "a")
        inward = inward.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            lowest.select("a", F.col("low").alias("b"))
        )
        edges = _saved(inward.distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = state


def _saved(edges: DataFrame) -> DataFrame:
    """Each step starts from files, so the plan does not grow with the number of steps."""
    spark = edges.sparkSession
    return save_and_reload(spark, edges, new_version(f"{output_root(spark)}/edges"), compression="zstd")
