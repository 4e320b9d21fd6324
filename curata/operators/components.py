"""Connected components of large graphs, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.session import run_dir
from curata.sources import write_and_read


def stored(df: DataFrame) -> DataFrame:
    """A round's links as a table of their own, which cuts the lineage."""
    return write_and_read(df.sparkSession, df, run_dir(df.sparkSession, "links"))


def components(links: DataFrame) -> DataFrame:
    """Return ``id`` and ``component``, the smallest ID reachable, for every node that has a link.

    ``links`` has columns ``a`` and ``b`` in any order; repeated links and links
    to oneself do no harm. Each round hangs neighbours under the smallest one
    around; the number of rounds grows with the logarithm of the number of
    nodes. Joins have one row per node on one side, so a node with very many
    links can be split.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = (0, None)
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        # Each node's smallest neighbour below it takes over the others.
        large = stored(large.union(edges.join(least, F.col("a") == F.col("node")).select("a", F.col("least").alias("b"))).where("a <> b").distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "node")
        small = large.join(lowest, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(small.union(lowest.select("node", "least")).where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    children = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return children.union(edges.select("b", "b").distinct())
