"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.session import new_run_folder


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for all nodes of ``edges`` (a, b).

    Each round moves every edge towards the smallest node next to it, first for larger
    neighbours, then for smaller ones, until all edges join a node to its component.  Rounds
    grow with the logarithm of the longest path.  Every round is written to the shared
    folder, so a lost executor costs no more than the round under way.
    """
    spark = edges.sparkSession

    def saved(frame: DataFrame) -> DataFrame:
        folder = new_run_folder(spark, "components")
        frame.write.parquet(folder)
        return spark.read.parquet(folder)

    def towards_smallest(links: DataFrame) -> DataFrame:
        """For links (u, v): v and the smallest of u and all nodes that u links to."""
        smallest = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        return links.join(smallest, "u")

    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long"))).first())

    current = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = state(current)
    for _ in range(max_rounds):
        both = current.select(F.col("a").alias("u"), F.col("b").alias("v")).union(current.select("b", "a"))
        large = towards_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        small = towards_smallest(large)
        moved = small.select(F.col("v").alias("a"), F.col("m").alias("b")).union(small.select("u", "m")).where("a != b")
        current = saved(moved.distinct())
        after = state(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
