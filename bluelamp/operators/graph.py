"""Connected components of a graph given by its edges, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links that one task may hold.
LINKS = 50_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node of ``edges`` (``a``, ``b``).

    Edges are rewritten until each node points to the smallest of its component: first every node's
    larger neighbours are linked to its smallest neighbour, then its smaller ones. The number of passes
    grows with the logarithm of the longest path, and each ends in a checkpoint. Null ends are ignored.
    The number of tasks follows that of the links, since each pass shuffles several times.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    tasks = 1 + links.count() // LINKS
    links, state = links.coalesce(tasks), None
    while True:
        both = links.union(links.select("v", "u").toDF("u", "v")).coalesce(tasks)
        least = both.groupBy("u").agg(F.min("v").alias("w")).select("u", F.least("u", "w").alias("w"))
        links = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("w").alias("v")).coalesce(tasks).distinct()
        least = links.groupBy("u").agg(F.min("v").alias("w"))
        links = links.join(least, "u").where("v != w").select(F.col("v").alias("u"), F.col("w").alias("v"))
        links = links.union(least).coalesce(tasks).distinct().coalesce(tasks).checkpoint()
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38)"))).first()
        if state == before:
            break
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
