"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``), the component named
    by its smallest node.

    Alternates two steps until nothing changes: each node links its larger neighbours, then
    its smaller ones, to the smallest node it knows.  Every step keeps the components and
    never adds edges, so no neighbour list is ever gathered, however large; the number of
    steps grows with the logarithm of the component size.  Each round is checkpointed.
    """
    shared_dir(edges.sparkSession)
    now = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
           .filter("a <> b").distinct().checkpoint())
    state = None
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = (both.filter("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        now = (small.select(F.col("b").alias("a"), F.col("m").alias("b"))
               .union(least.select("a", "m")).filter("a <> b").distinct().checkpoint())
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(seen) == state:
            break
        state = tuple(seen)
    roots = now.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
