"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), component being its smallest node.

    Alternates two steps: every node hands its larger neighbours to the smallest node it knows,
    then every node and its smaller neighbours move to the smallest of these. The links end as
    stars around the smallest nodes. Each step only takes minima and joins, so no node's
    neighbours are gathered in one place, and each round is written to the shared folder.
    """
    up = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        up = stored(up, "links")
        state = up.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = up.union(up.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        up = small.union(least).where("a != b").distinct()
    roots = up.select(F.col("b").alias("node")).distinct()
    return up.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", "node"))
