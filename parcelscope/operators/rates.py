"""The grouped-rate operator behind every late-delivery table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.numbers import round_half_even


def rate_table(df: DataFrame, keys, label: str = "is_late", size: str = "orders",
               hits: str = "late", pct: str = "late_pct", keep_rate: bool = False) -> DataFrame:
    """Per group: ``size`` rows, ``hits`` rows whose 0/1 ``label`` is 1, and
    ``pct`` = 100 x hits / size rounded to two places, ties to even.

    Aggregation is partial on the map side, so a hot group costs one row per task
    before the shuffle.  ``keep_rate`` keeps the unrounded ratio as ``_rate`` for
    ranking (ranking on the rounded figure would tie distinct rates).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(size),
        F.coalesce(F.sum(F.col(label).cast("long")), F.lit(0)).alias(hits))
    out = out.withColumn(pct, round_half_even(F.col(hits) * F.lit(100.0) / F.col(size)))
    if keep_rate:
        out = out.withColumn("_rate", F.col(hits) / F.col(size))
    return out


def at_least(df: DataFrame, size: str, minimum: int) -> DataFrame:
    return df.where(F.col(size) >= F.lit(minimum))
