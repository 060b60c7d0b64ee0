"""Streaming jobs run over a table folder until all present input is processed.

Each job reads its table as a file stream, keeps offsets and state under a
checkpoint folder, and returns the final result table.  Passing the same
``work_dir`` again resumes the same query: already processed files are skipped and
new files are added to the result.  ``max_files_per_trigger`` bounds the size of a
micro-batch on a live feed (default: all present files in one batch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators.orders import ORDER_STATUSES, ORDER_TIME_COLUMNS
from parcelscope.plans.sqlparts import ts
from parcelscope.settings import job_dir
from parcelscope.sources.csv import EmptyInputError
from parcelscope.sources.tables import (
    CUSTOMERS, ORDER_ITEMS, ORDER_REVIEWS, ORDER_UPDATES, ORDERS, read_table)
from parcelscope.streaming import change_feed
from parcelscope.streaming import jobs as J
from parcelscope.streaming.sources import table_stream

MIN_STATE_ORDERS = 100


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _dirs(spark, name, work_dir):
    work = (work_dir or job_dir(spark, name)).rstrip("/")
    return work, f"{work}/checkpoint"


def stream_order_quarantine(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate streamed orders; return the quarantine (order id, status, reasons)."""
    work, ckpt = _dirs(spark, "order_quarantine", work_dir)
    orders = table_stream(spark, base_dir, ORDERS, max_files_per_trigger)
    _run(J.start_order_quarantine(orders, f"{work}/orders", ckpt))
    q = J.quarantined_orders(spark, f"{work}/orders")
    if q is None:
        return spark.createDataFrame([], "order_id string, order_status string, reasons string")
    return q.select("order_id", "order_status", "reasons")


def stream_late_rate_by_month(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Running late rate per purchase month over the order stream."""
    work, ckpt = _dirs(spark, "late_rate_by_month", work_dir)
    agg = J.late_rate_by_month_counts(table_stream(spark, base_dir, ORDERS, max_files_per_trigger))
    _run(J.start_complete_aggregate(agg, f"{work}/result", ckpt))
    res = J.latest_result(spark, f"{work}/result")
    return J.with_late_pct(res).select("purchase_month", "orders", "late", "late_pct").orderBy(
        "purchase_month")


def stream_daily_deliveries(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries and late deliveries per delivery day over the order stream."""
    work, ckpt = _dirs(spark, "daily_deliveries", work_dir)
    agg = J.daily_delivery_counts(table_stream(spark, base_dir, ORDERS, max_files_per_trigger))
    _run(J.start_complete_aggregate(agg, f"{work}/result", ckpt))
    res = J.latest_result(spark, f"{work}/result")
    return res.select("delivery_day", "delivered", F.col("late").cast("bigint").alias("late")
                      ).orderBy("delivery_day")


def stream_review_scores_by_day(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Mean review score per creation day over the review stream, re-sent rows dropped."""
    work, ckpt = _dirs(spark, "review_scores_by_day", work_dir)
    reviews = table_stream(spark, base_dir, ORDER_REVIEWS, max_files_per_trigger)
    agg = J.review_scores_by_day_counts(reviews)
    _run(J.start_complete_aggregate(agg, f"{work}/result", ckpt))
    res = J.latest_result(spark, f"{work}/result")
    return res.select("creation_day", "reviews",
                      (F.col("score_sum") / F.col("reviews")).alias("mean_score"),
                      F.col("low_reviews").cast("bigint").alias("low_reviews")).orderBy("creation_day")


def stream_late_rate_by_state(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                              min_orders: int = MIN_STATE_ORDERS,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Running late rate per customer state: order stream joined to the customers table."""
    work, ckpt = _dirs(spark, "late_rate_by_state", work_dir)
    customers = read_table(spark, base_dir, CUSTOMERS)
    orders = table_stream(spark, base_dir, ORDERS, max_files_per_trigger)
    agg = J.late_rate_by_state_counts(orders, customers)
    _run(J.start_complete_aggregate(agg, f"{work}/result", ckpt))
    res = J.with_late_pct(J.latest_result(spark, f"{work}/result"))
    return (res.where(F.col("orders") >= min_orders)
            .orderBy(F.desc(F.col("late") / F.col("orders")), "customer_state")
            .select("customer_state", "orders", "late", "late_pct"))


def stream_item_rollup_upsert(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-order item rollup maintained by merging each streamed batch by order id."""
    work, ckpt = _dirs(spark, "item_rollup_upsert", work_dir)
    _run(J.start_item_rollup_upsert(table_stream(spark, base_dir, ORDER_ITEMS, max_files_per_trigger),
                                    f"{work}/target", ckpt))
    res = J.current_rollup(spark, f"{work}/target")
    return res.select("order_id", "item_count", "seller_count", "total_price", "total_freight")


def stream_order_dataset_upsert(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """The all-orders dataset kept current from streams of orders, items and customers."""
    from parcelscope.plans.upsert import current_dataset

    work, ckpt = _dirs(spark, "order_dataset_stream", work_dir)
    streams = [table_stream(spark, base_dir, name, max_files_per_trigger)
               for name in (ORDERS, ORDER_ITEMS, CUSTOMERS)]
    _run(J.start_order_dataset_upsert(*streams, f"{work}/state", ckpt))
    return current_dataset(spark, f"{work}/state")


def orders_from_change_feed(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the feed of order updates; return the current orders.

    Bad updates go to a quarantine table with their reasons. The same ``work_dir`` resumes."""
    work, ckpt = _dirs(spark, "order_updates", work_dir)
    updates = table_stream(spark, base_dir, ORDER_UPDATES, max_files_per_trigger)
    _run(change_feed.start_order_updates(updates, f"{work}/orders", ckpt))
    orders = change_feed.refresh_orders(spark, f"{work}/orders")
    if orders is None:
        raise EmptyInputError(f"{base_dir} holds no order updates")
    return orders


ORDERS_FROM_CHANGE_FEED_SQL = f"""WITH typed AS (SELECT order_id, version, batch, operation, customer_id, order_status,
    {", ".join(f"{ts(c)} AS {c}, {c} AS {c}_text" for c in ORDER_TIME_COLUMNS)} FROM order_updates),
good AS (SELECT * FROM typed WHERE operation = 'delete' OR (operation = 'upsert' AND customer_id IS NOT NULL
  AND order_status IN ({", ".join(f"'{x}'" for x in ORDER_STATUSES)})
  AND order_purchase_timestamp IS NOT NULL AND order_estimated_delivery_date IS NOT NULL)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY version DESC, batch DESC, operation DESC NULLS LAST,
  customer_id DESC NULLS LAST, order_status DESC NULLS LAST,
  {", ".join(f"{c}_text DESC NULLS LAST" for c in ORDER_TIME_COLUMNS)}) AS place FROM good)
SELECT order_id, version, customer_id, order_status, {", ".join(ORDER_TIME_COLUMNS)}
FROM ranked WHERE place = 1 AND operation = 'upsert'"""
