"""Keep the all-orders dataset current by upserting batches of orders, items and
customers.

Every input and the dataset are log-structured tables under ``state_dir``
(``streaming/logtables.py``): a batch appends its own rows, and only the orders it
touches get new dataset rows.  An order is touched when its row arrives or changes,
when items of it arrive (items may come before their order and wait in the log) or
when its customer's row arrives or changes.  Every ``compact_every`` batches each
table is folded into a snapshot.  A ledger entry, written last, records each applied
batch: a batch already in the ledger is skipped, so replaying it changes nothing, and
a batch that stopped half way is run again, rewriting only its own partitions.
Batches are applied in increasing id order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators import orders as O
from parcelscope.streaming import logtables as T
from parcelscope.streaming.sources import read_or_none, write_batch

DATASET_COLUMNS = ("order_id", "order_status", "target", "item_count", "total_price",
                   "total_freight_value", "customer_state")
ORDER_COLUMNS = O.ORDER_COLUMNS
CUSTOMER_COLUMNS = ("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                    "customer_city", "customer_state")
ITEM_COLUMNS = ("order_id", "item_count", "price_total", "freight_total")
COMPACT_EVERY = 20


def batch_applied(spark: SparkSession, state_dir: str, batch_id: int) -> bool:
    ledger = read_or_none(spark, f"{state_dir}/_ledger")
    return ledger is not None and not ledger.where(F.col("batch_id") == batch_id).isEmpty()


def _latest(spark, folder, upto, key, columns, keys: DataFrame | None = None):
    rows = T.rows_upto(spark, folder, upto, columns)
    if rows is None:
        return None
    if keys is not None:
        rows = rows.join(keys, key, "left_semi")
    return T.newest_per_key(rows, key, columns)


def _item_sums(spark, folder, upto, keys: DataFrame | None = None):
    rows = T.rows_upto(spark, folder, upto, ITEM_COLUMNS)
    if rows is None:
        return None
    if keys is not None:
        rows = rows.join(keys, "order_id", "left_semi")
    return rows.groupBy("order_id").agg(
        F.sum("item_count").alias("item_count"), F.sum("price_total").alias("price_total"),
        F.sum("freight_total").alias("freight_total"))


def _total_if_items(c: str):
    """A money total: null for an order without items, 0.0 when its items carry no value."""
    return F.when(F.col("item_count").isNotNull(), F.coalesce(F.col(c), F.lit(0))).cast("double")


def _dataset_rows(orders: DataFrame, items: DataFrame | None, customers: DataFrame | None):
    typed = O.target_all(O.typed_orders(orders))
    if items is not None:
        typed = typed.join(items, "order_id", "left")
    else:
        typed = typed.withColumns({c: F.lit(None).cast("decimal(28,2)") for c in ITEM_COLUMNS[1:]})
    if customers is not None:
        typed = typed.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    else:
        typed = typed.withColumn("customer_state", F.lit(None).cast("string"))
    return typed.select(
        "order_id", "order_status", "target",
        F.col("item_count").cast("bigint").alias("item_count"),
        _total_if_items("price_total").alias("total_price"),
        _total_if_items("freight_total").alias("total_freight_value"),
        "customer_state")


def apply_batch(spark: SparkSession, state_dir: str, batch_id: int, orders: DataFrame,
                items: DataFrame, customers: DataFrame,
                compact_every: int = COMPACT_EVERY) -> bool:
    """Merge one batch and add dataset rows for the orders it touches; False if the
    batch was applied before."""
    state_dir = state_dir.rstrip("/")
    if batch_applied(spark, state_dir, batch_id):
        return False
    o_dir, i_dir, c_dir, d_dir = (f"{state_dir}/{n}" for n in ("orders", "items", "customers", "dataset"))
    T.append(orders.select(*ORDER_COLUMNS), o_dir, batch_id)
    T.append(customers.select(*CUSTOMER_COLUMNS), c_dir, batch_id)
    T.append(items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum(F.col("price").cast("decimal(18,2)")).alias("price_total"),
        F.sum(F.col("freight_value").cast("decimal(18,2)")).alias("freight_total")), i_dir, batch_id)

    # Orders touched by this batch: new or changed rows, new items, changed customers.
    all_orders = T.rows_upto(spark, o_dir, batch_id, ORDER_COLUMNS)
    if all_orders is None:  # no batch has brought an order yet: items and customers wait in their logs
        write_batch(spark.range(1).select(F.lit(True).alias("applied")), f"{state_dir}/_ledger",
                    "batch_id", batch_id)
        return True
    by_customer = (all_orders.join(customers.select("customer_id"), "customer_id", "left_semi")
                   .select("order_id"))
    touched = (orders.select("order_id").unionByName(items.select("order_id"))
               .unionByName(by_customer).distinct())
    latest_orders = _latest(spark, o_dir, batch_id, "order_id", ORDER_COLUMNS, touched)
    cust_keys = latest_orders.select("customer_id").distinct()
    rows = _dataset_rows(latest_orders, _item_sums(spark, i_dir, batch_id, touched),
                         _latest(spark, c_dir, batch_id, "customer_id", CUSTOMER_COLUMNS, cust_keys))
    T.append(rows, d_dir, batch_id)

    if compact_every and batch_id % compact_every == compact_every - 1:
        T.snapshot(_latest(spark, o_dir, batch_id, "order_id", ORDER_COLUMNS), o_dir, batch_id)
        T.snapshot(_latest(spark, c_dir, batch_id, "customer_id", CUSTOMER_COLUMNS), c_dir, batch_id)
        T.snapshot(_item_sums(spark, i_dir, batch_id), i_dir, batch_id)
        T.snapshot(_latest(spark, d_dir, batch_id, "order_id", DATASET_COLUMNS), d_dir, batch_id)
    write_batch(spark.range(1).select(F.lit(True).alias("applied")), f"{state_dir}/_ledger",
                "batch_id", batch_id)
    return True


def current_dataset(spark: SparkSession, state_dir: str) -> DataFrame:
    """The dataset after the last applied batch: the newest row of each order."""
    d_dir = f"{state_dir.rstrip('/')}/dataset"
    upto = T.last_batch(spark, d_dir)
    if upto is None:
        return spark.createDataFrame(
            [], "order_id string, order_status string, target tinyint, item_count bigint, "
                "total_price double, total_freight_value double, customer_state string")
    return _latest(spark, d_dir, upto, "order_id", DATASET_COLUMNS).select(*DATASET_COLUMNS)


# Expected result after every batch: a rebuild over all rows of the three tables.
ORDER_DATASET_REBUILD_SQL = """WITH roll AS (SELECT order_id, count(*) AS item_count,
    sum(CAST(price AS DECIMAL(18,2)))::DOUBLE AS total_price,
    sum(CAST(freight_value AS DECIMAL(18,2)))::DOUBLE AS total_freight_value
  FROM order_items GROUP BY order_id),
t AS (SELECT order_id, customer_id, order_status,
  CASE WHEN regexp_full_match(order_delivered_customer_date,
      '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS d,
  CASE WHEN regexp_full_match(order_estimated_delivery_date,
      '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS e
  FROM shop_orders)
SELECT t.order_id, t.order_status, CAST(coalesce(d > e, false) AS TINYINT) AS target,
  r.item_count, r.total_price, r.total_freight_value, c.customer_state
FROM t LEFT JOIN roll r USING (order_id) LEFT JOIN customers c USING (customer_id)"""
