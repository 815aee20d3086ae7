"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.llm.storage import stored


def _contract(links: DataFrame, large: bool) -> DataFrame:
    """Hang the larger (or the smaller) neighbours of every node on its smallest neighbour."""
    ways = links if not large else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ways.groupBy("a").agg(F.min("b").alias("least"))
    joined = ways.join(least.select(F.col("a").alias("node"), F.least("a", "least").alias("root")), F.col("a") == F.col("node"))
    moved = joined.where(F.col("b") > F.col("a")) if large else joined
    out = moved.select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not large:
        out = out.unionByName(joined.select("a", F.col("root").alias("b")))
    return out.where(F.col("a") > F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node; a component is named by its smallest node.

    ``links`` has columns ``a`` and ``b`` of one sortable type. Each round is two
    joins on nodes and is written out; the rounds end when no link changes.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    seen = None
    while True:
        count, total = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (count, total) == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = (count, total)
        links = stored(_contract(_contract(links, large=True), large=False), "links")
