"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.storage import stored


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one parent at most and no parent has one itself."""
    roles = F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("child")),
                    F.struct(F.col("v").alias("node"), F.lit(0).alias("child")))
    return (edges.select(F.inline(roles)).groupBy("node")
            .agg(F.sum("child").alias("parents"), F.min("child").alias("least"))
            .where("parents > 1 or parents = 1 and least = 0").isEmpty())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links``.

    ``links`` has the columns ``a`` and ``b``. Large-star and small-star steps
    alternate: each points all neighbours of a node at the smallest one, first
    the greater neighbours, then the rest. The table ends as one star per
    component, after about log(size) rounds; links that are stars from the start
    take none. Every step groups with partial minimums and joins stored tables,
    so a node with very many links is no single task's work.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("u"),
                                                F.least("a", "b").alias("v")).distinct(), "links")
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "least")
        large = stored(both.join(least, "u").where("v > u and v != m")
                       .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "large")
        least = stored(large.groupBy("u").agg(F.min("v").alias("m")), "least")
        edges = stored(large.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")),
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v").where("u != v").distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
