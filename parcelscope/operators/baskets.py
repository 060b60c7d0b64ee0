"""Frequent itemsets: what is often found together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.operators.frames import stored


def frequent_sets(baskets: DataFrame, items: str, percent: int) -> DataFrame:
    """``(items, baskets, lift)`` for each set of two or more items that at least ``percent`` of the
    ``baskets`` hold together.

    ``items`` is an array of distinct texts. ``lift`` compares the set's share of the baskets with
    what it would be if its items had nothing to do with each other."""
    baskets = stored(baskets.select(items), "baskets")
    total = baskets.count()
    # A little below the limit, so that rounding loses no set on it; the exact test follows.
    found = FPGrowth(itemsCol=items, minSupport=percent / 100 * (1 - 1e-9)).fit(baskets).freqItemsets
    found = stored(found.where(F.col("freq") * 100 >= percent * total).select(F.array_sort("items").alias("items"), "freq"), "itemsets")
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / total).alias("share"))
    sets = found.where(F.size("items") > 1)
    return (sets.withColumn("item", F.explode("items")).join(single, "item").groupBy("items", "freq")
            .agg(F.product("share").alias("chance"))
            .select("items", F.col("freq").alias("baskets"), (F.col("freq") / total / F.col("chance")).alias("lift")))
