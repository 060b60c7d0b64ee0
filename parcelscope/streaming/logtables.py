"""Log-structured tables for upserts on plain Parquet folders.

A table is a log of per-batch partitions (``batch_id=N``) plus occasional snapshots
(``upto=M``) that fold the log up to batch M.  Writers only add their own batch's
partition (replacing it on a replay), readers take the newest snapshot at or before
the batch they need and the log partitions after it.  Writes per batch are
proportional to the batch, and snapshots bound the part of the log a read visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.streaming.sources import read_or_none, write_batch


def since_snapshot(spark, folder: str, upto: int) -> tuple[DataFrame | None, DataFrame | None]:
    """(snapshot rows, log rows with ``batch_id``) that together cover batches <= ``upto``."""
    snaps = read_or_none(spark, f"{folder}/snapshots")
    snap, since = None, -1
    if snaps is not None:
        top = snaps.where(F.col("upto") <= F.lit(upto)).agg(F.max("upto")).first()[0]
        if top is not None:
            snap, since = snaps.where(F.col("upto") == F.lit(top)).drop("upto"), top
    log = read_or_none(spark, f"{folder}/log")
    if log is not None:
        log = log.where((F.col("batch_id") > F.lit(since)) & (F.col("batch_id") <= F.lit(upto)))
    return snap, log


def rows_upto(spark, folder: str, upto: int, columns) -> DataFrame | None:
    """Snapshot and log rows up to ``upto``, tagged with ``batch_id`` (-1 for the snapshot)."""
    snap, log = since_snapshot(spark, folder, upto)
    parts = []
    if snap is not None:
        parts.append(snap.select(*columns, F.lit(-1).cast("long").alias("batch_id")))
    if log is not None:
        parts.append(log.select(*columns, "batch_id"))
    if not parts:
        return None
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def newest_per_key(rows: DataFrame, key: str, columns) -> DataFrame:
    """The row of the highest ``batch_id`` per key (ties: the largest row)."""
    rest = [c for c in columns if c != key]
    best = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in rest]))
    return rows.groupBy(key).agg(best.alias("__b")).select(
        key, *[F.col(f"__b.{c}").alias(c) for c in rest])


def append(df: DataFrame, folder: str, batch_id: int) -> None:
    write_batch(df, f"{folder}/log", "batch_id", batch_id)


def snapshot(df: DataFrame, folder: str, batch_id: int) -> None:
    write_batch(df, f"{folder}/snapshots", "upto", batch_id)


def last_batch(spark, folder: str) -> int | None:
    log = read_or_none(spark, f"{folder}/log")
    return None if log is None else log.agg(F.max("batch_id")).first()[0]
