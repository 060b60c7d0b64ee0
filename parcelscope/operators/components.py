"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.operators.frames import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; the component is its
    smallest node.

    Alternates the large-star and small-star steps, which point each neighbourhood at its
    smallest member, until a round changes nothing. Each round is written to the shared
    folder. Null ends are ignored and self-links add nothing.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .union(links.select("v", "v").distinct()))
        before = state
        links = stored(_small_star(_large_star(links)), "links")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    low = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(low).distinct()
