"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); a component is its smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours link to its
    smallest neighbour, then its smaller ones do. The links never grow in number, and the
    steps needed grow with the logarithm of the longest path.
    """
    edges = (
        links.filter("a <> b")
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != before:
        before = now
        both = edges.select("high", "low").unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), "high").alias("least"))
        larger = both.join(least, "high").filter("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        ends = F.explode(F.array("high", "low")).alias("high")
        edges = (
            larger.join(least, "high")
            .select(ends, F.col("least").alias("low"))
            .filter("high <> low")
            .distinct()
            .checkpoint()
        )
    roots = edges.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("component"))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
