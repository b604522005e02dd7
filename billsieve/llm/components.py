"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsieve.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a, b)`` that is not its component's smallest node.

    Alternating star contraction: each round links every node's larger
    neighbours, then its smaller ones, to the smallest node next to it.  The
    edge list never grows, and the number of rounds follows the logarithm of a
    component's diameter.  Smallest neighbours are found by aggregation, which
    combines before the shuffle, so a node with very many neighbours costs no
    single task.  Edges stay in Spark; each round's list is written to the
    shared folder.  Loops and repeated edges are ignored; no edges give no rows.
    """
    links = stored(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct(),
        "links",
    )
    before = None
    while (now := _signature(links)) != before and now[0]:
        before = now
        both = links.select(F.col("high").alias("u"), F.col("low").alias("v")).union(links.select("low", "high"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        outer = both.where("v > u").join(least, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()
        least = outer.groupBy("high").agg(F.min("low").alias("m"))
        inner = outer.join(least, "high").where("low != m").select(F.col("low").alias("high"), F.col("m").alias("low"))
        links = stored(inner.union(least).distinct(), "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _signature(links: DataFrame) -> tuple:
    """Count and order-free hash of the list; equal for two rounds once every component is a star."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
