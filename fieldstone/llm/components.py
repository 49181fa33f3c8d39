"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldstone.llm.shared import saved


def _stars(pairs: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, itself included, beside each of its links."""
    centre = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return pairs.join(centre, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours link to its smallest
    neighbour, then its smaller ones do. Only links cross the shuffle and their number never grows,
    so a node with very many links is an ordinary skewed join. Links of a node to itself and null
    ends are ignored; an empty table gives an empty result.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = saved(links.where("a > b").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _stars(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        smaller = _stars(larger)
        links = saved(smaller.select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .unionByName(smaller.select("a", F.col("m").alias("b"))).where("a > b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.col("b").cast("decimal(38,0)")),
                          F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
