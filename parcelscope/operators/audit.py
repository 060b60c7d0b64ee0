"""Relationship audit operators: orphans, repeated keys and fan-out.

An edge is audited by grouping the *union* of child keys and parent keys once:
each key ends up as one row with its child row count and whether any parent has
it.  Grouping treats null as a value, so a null child key finds a null parent key
and nulls repeat each other, and the map-side partial aggregation reduces both
sides (a many-to-many edge cannot multiply rows, a hot key costs one row per task)
before the single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """``(k, n)``: rows per key value, null included as a value."""
    return df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))


def key_presence(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                 ) -> DataFrame:
    """``(k, n, has_parent)``: child rows per key value and whether the parent has it."""
    tagged = (child.select(F.col(child_key).alias("k"), F.lit(1).alias("c"), F.lit(False).alias("p"))
              .unionByName(parent.select(F.col(parent_key).alias("k"), F.lit(0).alias("c"),
                                         F.lit(True).alias("p"))))
    return (tagged.groupBy("k").agg(F.sum("c").alias("n"), F.max("p").alias("has_parent"))
            .where(F.col("n") > 0))


def relationship_stats(name: str, child: DataFrame, child_key: str, parent: DataFrame,
                       parent_key: str, drop_null_child: bool = False) -> DataFrame:
    """One row: ``relationship, orphans, repeated_key_rows, child_rows``."""
    if drop_null_child:
        child = child.dropna(subset=[child_key])
    keys = key_presence(child, child_key, parent, parent_key)
    return keys.agg(
        F.coalesce(F.sum(F.when(~F.col("has_parent"), F.col("n"))), F.lit(0))
        .cast("bigint").alias("orphans"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("repeated_key_rows"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("child_rows"),
    ).select(F.lit(name).alias("relationship"), "orphans", "repeated_key_rows", "child_rows")


def key_uniqueness(table: str, df: DataFrame, key: str) -> DataFrame:
    """One row: table, column, rows, rows repeating an earlier value, and is_unique."""
    counts = key_counts(df, key)
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("repeated_rows"),
    ).select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), "rows",
             "repeated_rows", (F.col("repeated_rows") == 0).alias("is_unique"))


def orphan_rows(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                ) -> DataFrame:
    """Child rows whose key has no parent (null-safe), every repeated row kept.

    Repeated parent keys do not change an anti join, so they are not removed first.
    """
    parents = parent.select(F.col(parent_key).alias("__pk"))
    return child.join(parents, child[child_key].eqNullSafe(parents["__pk"]), "left_anti")
