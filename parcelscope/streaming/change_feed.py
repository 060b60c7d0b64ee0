"""Current orders from a feed of whole-row updates that may come late, twice or malformed.

The newest good row of an order wins by its version, wherever it stands in the feed. That is
a maximum, so neither the order of arrival nor repeats matter: a micro-batch only appends its
own newest row per order and never reads what is stored. :func:`refresh_orders` folds what was
appended since the last saved table into the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions.times import parse_time
from parcelscope.operators import orders as O
from parcelscope.streaming import logtables as T
from parcelscope.streaming.jobs import _start
from parcelscope.streaming.sources import read_or_none, write_batch

# In order of precedence: the greatest row of an order is its newest.
UPDATE_COLUMNS = ("version", "batch", "operation", "customer_id", "order_status", *O.ORDER_TIME_COLUMNS)


def with_reasons(updates: DataFrame) -> DataFrame:
    """Updates with ``reasons``, the names of what is wrong; empty for a good row."""
    upsert = F.col("operation").eqNullSafe("upsert")
    known = F.coalesce(F.col("order_status").isin(list(O.ORDER_STATUSES)), F.lit(False))
    wrong = {
        "operation": ~upsert & ~F.col("operation").eqNullSafe("delete"),
        "customer_id": upsert & F.col("customer_id").isNull(),
        "order_status": upsert & ~known,
        O.PURCHASED: upsert & parse_time(O.PURCHASED).isNull(),
        O.ESTIMATED: upsert & parse_time(O.ESTIMATED).isNull(),
    }
    return updates.withColumn("reasons", F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in wrong.items()])))


def newest_updates(updates: DataFrame) -> DataFrame:
    """One row per order: the greatest in ``UPDATE_COLUMNS``, text by code point, null lowest."""
    return updates.groupBy("order_id").agg(F.max(F.struct(*UPDATE_COLUMNS)).alias("newest")).select("order_id", "newest.*")


def apply_updates(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Append a micro-batch's newest good row per order, and its bad rows with their reasons."""
    checked = with_reasons(batch.select("order_id", *UPDATE_COLUMNS))
    T.append(newest_updates(checked.where(F.size("reasons") == 0)), out_dir, batch_id)
    write_batch(checked.where(F.size("reasons") > 0), f"{out_dir}/quarantine", "batch_id", batch_id)


def start_order_updates(updates: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Apply a stream of order updates to the tables under ``out_dir``."""
    writer = updates.writeStream.foreachBatch(lambda batch, batch_id: apply_updates(batch, batch_id, out_dir))
    return _start(writer, checkpoint, trigger)


def refresh_orders(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Save the next version of the orders table if updates came in, and return the orders.

    The table keeps deleted orders' last versions, so that a late older row can't bring
    them back; they are left out of what is returned. Null if nothing was ever applied."""
    last = T.last_batch(spark, out_dir)
    if last is None:
        return None
    saved, log = T.since_snapshot(spark, out_dir, last)
    fresh = log.drop("batch_id")
    if saved is None or not log.isEmpty():
        T.snapshot(newest_updates(fresh if saved is None else saved.unionByName(fresh)), out_dir, last)
        saved, _ = T.since_snapshot(spark, out_dir, last)
    return saved.where("operation = 'upsert'").select(
        "order_id", "version", "customer_id", "order_status", *[parse_time(c).alias(c) for c in O.ORDER_TIME_COLUMNS])


def quarantined_updates(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Every bad update as it came, with ``reasons``."""
    return read_or_none(spark, f"{out_dir}/quarantine")
