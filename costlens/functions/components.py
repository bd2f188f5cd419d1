"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.plans.workspace import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node of its component, for every node in ``links`` (a, b).

    Each round ties every node's neighbours to the smallest of them: first those above the node, then those
    below it. Long chains so shorten by more than half each time, and the number of links never grows. What a
    round has found is written to the shared checkpoint folder; a lost executor costs that round only.
    A node with very many links is reduced by aggregation, never gathered.
    """
    spark, folder = links.sparkSession, new_run_dir(links.sparkSession, "components")
    a, b = F.greatest("a", "b"), F.least("a", "b")
    links.filter("a <> b").select(a.alias("a"), b.alias("b")).distinct().write.parquet(f"{folder}/0")
    done, before = 0, None
    while True:
        edges = spark.read.parquet(f"{folder}/{done}")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        above = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        above = above.filter("a <> b").distinct()
        least = above.groupBy("a").agg(F.min("b").alias("m"))
        below = above.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        below.union(least.select("a", "m")).distinct().write.parquet(f"{folder}/{done + 1}")
        done += 1
    stars = spark.read.parquet(f"{folder}/{done}")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
