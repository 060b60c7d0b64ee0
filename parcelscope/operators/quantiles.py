"""Exact and approximate quantiles that never gather a whole group in one task.

``percentile`` keeps every distinct value of a group in one aggregation buffer, which
for a global or two-group quantile over a large table means one task holding most of
the data.  :func:`exact_quantiles` instead

1. counts each distinct value per group (map-side partial aggregation collapses hot
   values to one row per task),
2. range-partitions the value counts by (group, value) and computes running counts
   inside each range partition,
3. turns per-partition totals (a few rows per partition) into offsets, and
4. keeps only the value-count rows that hold the ranks each quantile needs.

Quantiles use linear interpolation between order statistics, like the common
dataframe default: the p-quantile of n values is x[k] + f * (x[k+1] - x[k]) with
k + f = p * (n - 1), x 0-based.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.operators.frames import stored
from parcelscope.settings import shuffle_partitions


def exact_quantiles(df: DataFrame, value: str, probs, group_cols=(), partitions: int | None = None,
                    keep_empty_groups: bool = False) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group.

    Returns one row per (group, p) with columns ``*group_cols, p, quantile``.  Nulls
    are skipped; a group with no non-null value yields no rows, or with
    ``keep_empty_groups`` one row per p with a null quantile.
    """
    group_cols = list(group_cols)
    n_parts = partitions or shuffle_partitions(df.sparkSession)
    v = F.col(value)

    all_counts = (df.groupBy(*group_cols, v.cast("double").alias("v"))
                  .agg(F.count(F.lit(1)).alias("c")))
    counts = all_counts.where(F.col("v").isNotNull())
    ranged = stored(counts.repartitionByRange(n_parts, *group_cols, "v")
                    .withColumn("pid", F.spark_partition_id()), "value-counts")
    within = Window.partitionBy("pid", *group_cols).orderBy("v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranged = ranged.withColumn("cum_in_part", F.sum("c").over(within))

    totals = ranged.groupBy("pid", *group_cols).agg(F.sum("c").alias("part_total"))
    before = Window.partitionBy(*group_cols).orderBy("pid").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = totals.select(
        "pid", *group_cols,
        F.coalesce(F.sum("part_total").over(before), F.lit(0)).alias("offset"),
        F.sum("part_total").over(whole).alias("n"))

    join_keys = ["pid", *group_cols]
    placed = ranged.join(offsets, on=join_keys, how="inner").select(
        *group_cols, "v", "n",
        (F.col("offset") + F.col("cum_in_part") - F.col("c") + 1).alias("first_rank"),
        (F.col("offset") + F.col("cum_in_part")).alias("last_rank"))

    # For each p the two 1-based ranks k+1 and k+2 bracketing p * (n - 1).
    wanted = F.array(*[F.struct(F.lit(float(p)).alias("p")) for p in probs])
    targets = placed.select("*", F.inline(wanted))
    pos = F.col("p") * (F.col("n") - 1)
    k = F.floor(pos)
    targets = targets.withColumns({
        "lo_rank": k + 1,
        "hi_rank": F.least(k + 2, F.col("n")),
        "frac": pos - k,
    })
    hit_lo = (F.col("lo_rank") >= F.col("first_rank")) & (F.col("lo_rank") <= F.col("last_rank"))
    hit_hi = (F.col("hi_rank") >= F.col("first_rank")) & (F.col("hi_rank") <= F.col("last_rank"))
    picked = targets.where(hit_lo | hit_hi)
    result = picked.groupBy(*group_cols, "p").agg(
        F.max(F.when(hit_lo, F.col("v"))).alias("x_lo"),
        F.max(F.when(hit_hi, F.col("v"))).alias("x_hi"),
        F.max("frac").alias("frac"))
    result = result.select(
        *group_cols, "p",
        (F.col("x_lo") + F.col("frac") * (F.col("x_hi") - F.col("x_lo"))).alias("quantile"))
    if keep_empty_groups:
        result = _with_empty_groups(result, all_counts, probs, group_cols)
    return result

def _with_empty_groups(result: DataFrame, counts: DataFrame, probs, group_cols) -> DataFrame:
    """Add null-quantile rows for groups whose value counts hold only nulls."""
    empty = (counts.groupBy(*group_cols).agg(F.count("v").alias("__values"))
             .where(F.col("__values") == 0)
             .select(*group_cols, F.inline(F.array(*[F.struct(F.lit(float(p)).alias("p"))
                                                     for p in probs])))
             .withColumn("quantile", F.lit(None).cast("double")))
    return result.unionByName(empty)


def approx_quantiles(df: DataFrame, value: str, probs, group_cols=(), accuracy: int = 10_000,
                     ) -> DataFrame:
    """Approximate quantiles with a bounded-size sketch per group.

    The rank error is at most ``n / accuracy``; the default keeps it well inside 1%.
    Returns one row per (group, p) with ``quantile``.
    """
    group_cols = list(group_cols)
    arr = F.percentile_approx(F.col(value).cast("double"), list(map(float, probs)), accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(*group_cols).agg(arr.alias("qs"))
    zipped = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("qs").alias("quantile"))
    return agg.select(*group_cols, F.inline(zipped))
