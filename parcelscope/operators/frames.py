"""Small frame-shaping helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared checkpoint folder once and read it back: what follows
    reads the columns it needs from files that outlive any executor."""
    from parcelscope.settings import job_dir

    path = job_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stack_metrics(df: DataFrame, metrics: dict, keys=()) -> DataFrame:
    """Turn named numeric expressions of ``df`` into rows ``(*keys, metric, value double)``."""
    keys = list(keys)
    arr = F.array(*[F.struct(F.lit(name).alias("metric"), expr.cast("double").alias("value"))
                    for name, expr in metrics.items()])
    return df.select(*keys, F.inline(arr))


def pivot_metrics(long: DataFrame, columns: dict, keys=()) -> DataFrame:
    """Inverse of :func:`stack_metrics`: one row per key (a single row without keys).

    ``columns`` maps each metric name to its output type.  The aggregate is global
    only over the already-reduced metric rows.
    """
    aggs = [F.max(F.when(F.col("metric") == name, F.col("value"))).cast(t).alias(name)
            for name, t in columns.items()]
    keys = list(keys)
    return long.groupBy(*keys).agg(*aggs) if keys else long.agg(*aggs)


def global_rank(df: DataFrame, order_cols, name: str = "rank", partitions: int | None = None,
                ) -> DataFrame:
    """Add a 1-based rank in ``order_cols`` order without a single-task window.

    Rows are range-partitioned and sorted within partitions; each row's position
    inside its partition comes from ``monotonically_increasing_id`` (partition id in
    the upper bits, row index in the lower 33 bits), and partition offsets come from
    per-partition counts (a few rows).  The placed rows are written once, since Spark could
    partition them anew, with other bounds, for the counts and for the ranks.  Give a unique tie-breaker in ``order_cols``
    for a deterministic result.
    """
    from parcelscope.settings import shuffle_partitions

    n = partitions or shuffle_partitions(df.sparkSession)
    placed = stored(df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
                    .withColumn("__pid", F.spark_partition_id())
                    .withColumn("__idx", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))),
                    "ranked")
    from pyspark.sql import Window

    counts = placed.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    # The window runs over one row per partition.
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    return (placed.join(F.broadcast(offsets), "__pid")
            .withColumn(name, (F.col("__off") + F.col("__idx") + 1).cast("bigint"))
            .drop("__pid", "__idx", "__off"))


#: Rows of a table that is broadcast at most; a larger one is joined by a shuffle.
BROADCAST_ROWS = 100_000


def small(frame: DataFrame) -> DataFrame:
    """A stored frame, marked for broadcast if it has few rows."""
    return F.broadcast(frame) if frame.count() <= BROADCAST_ROWS else frame


def group_rank(rows: DataFrame, group: str, order_cols, name: str = "rank") -> DataFrame:
    """Add each row's 1-based rank within its ``group`` in ``order_cols`` order.

    Rows are sorted in ranges of group and order, so a group of any size spreads over many
    tasks; a window over the group would sort it in one.  Give a unique tie-breaker in
    ``order_cols`` for a deterministic result.  Null is a group too.
    """
    from pyspark.sql import Window

    from parcelscope.settings import shuffle_partitions

    placed = stored(rows.repartitionByRange(shuffle_partitions(rows.sparkSession), group, *order_cols)
                    .sortWithinPartitions(group, *order_cols)
                    .withColumn("__part", F.spark_partition_id())
                    .withColumn("__row", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))),
                    "ranked")
    runs = placed.groupBy("__part", group).agg(F.min("__row").alias("first"), F.count("*").alias("rows"))
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first") + 1
    shifts = small(stored(runs.select(F.col("__part").alias("__of_part"), F.col(group).alias("__of_group"),
                                      shift.alias("__shift")), "shifts"))
    same = (F.col("__part") == F.col("__of_part")) & F.col(group).eqNullSafe(F.col("__of_group"))
    return placed.join(shifts, same).select(*rows.columns, (F.col("__row") + F.col("__shift")).alias(name))
