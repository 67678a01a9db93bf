"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scour.llm.shared import checkpointed


def _smallest(links: DataFrame) -> DataFrame:
    """For each node ``a``, the smallest of itself and the nodes it links to."""
    return links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns a, b).

    The root is the component's smallest node. Each pass first links every
    node's larger neighbours to its smallest neighbour, then its smaller ones;
    the passes end when only stars are left. Their number grows with the
    logarithm of the longest chain, and no pass holds a node's neighbours
    together.
    """
    links = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        smaller = larger.join(_smallest(larger), "a")
        links = checkpointed(
            smaller.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(smaller.select("a", F.col("m").alias("b")))
            .where("a <> b")
            .distinct()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
