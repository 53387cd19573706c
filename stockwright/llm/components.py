"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import kept


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Each node's neighbours (the larger ones, or the smaller ones and itself) tied to its smallest neighbour."""
    both = edges if not larger else edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("src", "low"))
    tied = both.join(least, "src")
    if larger:
        tied = tied.where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    else:
        tied = tied.select(F.col("dst").alias("src"), F.col("low").alias("dst")).unionByName(
            least.select("src", F.col("low").alias("dst")))
    return tied.where("src != dst").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (src, dst): columns ``node`` and ``component``.

    Alternates two local steps that tie every node's neighbours to the smallest of
    them, until nothing changes; a path of n nodes takes about log n rounds.  Nodes
    that are their component's smallest are left out, as are self-links.
    """
    current = kept(edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                   .where("src != dst").distinct())
    mark = None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if seen == mark or not seen[0]:
            return current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
        mark = seen
        larger = _stars(current, True).select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        current = kept(_stars(larger, False))
