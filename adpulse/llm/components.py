"""Connected components of links between numbered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node (component) of every node in ``links`` (a, b).

    Alternates two steps that hang every node's neighbours on the smallest one:
    first its larger neighbours, then its smaller ones. The links shrink to one
    star per component in about as many rounds as the logarithm of its size.
    Links with null ends and links to oneself are ignored.
    """
    edges = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "components")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("e"))
        edges = stage(small.select("e.a", F.col("e.least").alias("b")).where("a > b").distinct(), "components")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
