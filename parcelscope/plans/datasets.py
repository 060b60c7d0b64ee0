"""Order-level datasets: item rollups, checked joins, the analysis base and the
all-orders modelling dataset, plus the typed layer written from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.operators import orders as O
from parcelscope.operators.frames import stored
from parcelscope.operators.guards import (
    assert_grain, assert_unique_keys, checked_left_join, grain_report)
from parcelscope.operators.rollups import item_rollup, item_rollup_sellers, item_totals as _totals
from parcelscope.plans import late_delivery as L
from parcelscope.plans.sqlparts import COHORT, TYPED_ORDERS
from parcelscope.settings import job_dir, make_dirs
from parcelscope.sources.csv import write_csv_table
from parcelscope.sources.tables import (
    CUSTOMERS, ORDER_ITEMS, ORDERS, read_table, require_rows)
from parcelscope.functions.times import parse_time


# ---------------------------------------------------------------- rollups

def item_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order id in the item table: value, freight and item totals."""
    return _totals(read_table(spark, base_dir, ORDER_ITEMS))


ITEM_TOTALS_SQL = """SELECT order_id,
  coalesce(sum(CAST(price AS DECIMAL(18,2))), 0)::DOUBLE AS total_order_value,
  coalesce(sum(CAST(freight_value AS DECIMAL(18,2))), 0)::DOUBLE AS total_freight_value,
  count(order_item_id) AS total_items
FROM order_items GROUP BY order_id"""


def item_rollup_with_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order id: item count, distinct sellers, price and freight totals."""
    return item_rollup_sellers(read_table(spark, base_dir, ORDER_ITEMS))


ITEM_ROLLUP_SELLERS_SQL = """SELECT order_id, count(order_item_id) AS item_count,
  count(DISTINCT seller_id) AS seller_count,
  coalesce(sum(CAST(price AS DECIMAL(18,2))), 0)::DOUBLE AS total_price,
  coalesce(sum(CAST(freight_value AS DECIMAL(18,2))), 0)::DOUBLE AS total_freight
FROM order_items GROUP BY order_id"""


# ---------------------------------------------------------------- checked joins

def orders_with_items_checked_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order with its item rollup (nulls when it has no items).

    Fails unless order ids are unique in the orders table (checked over the whole
    table) and in the rollup; both checks run as one job.  Order ids are never null
    in the orders table, so the join is a plain equi-join: the rollup is already
    hash-partitioned by order id and only the orders are shuffled.
    """
    orders = read_table(spark, base_dir, ORDERS).select("order_id", "order_status")
    rollup = item_rollup_sellers(read_table(spark, base_dir, ORDER_ITEMS)).select(
        "order_id", "item_count", "seller_count", "total_price", "total_freight")
    return checked_left_join(orders, rollup, "order_id", "one_to_one", "shop_orders",
                             "item rollup", null_safe=False)


ORDERS_WITH_ITEMS_CHECKED_JOIN_SQL = f"""WITH {L._ROLLUP_SQL}
SELECT o.order_id, o.order_status, r.item_count, r.seller_count, r.total_price, r.total_freight
FROM shop_orders o LEFT JOIN roll r ON o.order_id IS NOT DISTINCT FROM r.order_id"""


def orders_with_customer_checked_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order with its customer's city and state; fails if a customer id repeats."""
    orders = read_table(spark, base_dir, ORDERS).select("order_id", "customer_id")
    customers = read_table(spark, base_dir, CUSTOMERS).select(
        "customer_id", "customer_city", "customer_state")
    return checked_left_join(orders, customers, "customer_id", "many_to_one", "shop_orders",
                             "customers")


ORDERS_WITH_CUSTOMER_CHECKED_JOIN_SQL = """SELECT o.order_id, o.customer_id, c.customer_city,
  c.customer_state
FROM shop_orders o LEFT JOIN customers c ON o.customer_id IS NOT DISTINCT FROM c.customer_id"""


# ---------------------------------------------------------------- analysis base

BASE_COLUMNS = (
    *O.ORDER_COLUMNS, "is_late", "item_count", "seller_count", "total_price", "total_freight",
    "customer_city", "customer_state", "promised_days", "purchase_month", "purchase_weekday",
    "purchase_hour",
)


def analysis_base_frame(orders_raw: DataFrame, items: DataFrame, customers: DataFrame,
                        check: bool = True) -> tuple[DataFrame, DataFrame]:
    """Delivered cohort + item rollup + customer location + purchase-time features.

    Returns ``(cohort, base)``.  With ``check`` the customer key and the cohort's order
    key are verified over the whole tables before joining.
    """
    cohort = O.label_cohort(orders_raw)
    customers = customers.select("customer_id", "customer_city", "customer_state")
    if check:
        assert_unique_keys([(customers, "customer_id", "customers"),
                            (cohort, "order_id", "delivered cohort")])
    rollup = item_rollup_sellers(items)
    with_items = cohort.join(rollup, "order_id", "left")
    cust = customers.withColumnRenamed("customer_id", "__cid")
    joined = with_items.join(cust, with_items["customer_id"].eqNullSafe(cust["__cid"]), "left")
    base = O.with_time_features(joined.drop("__cid")).select(*BASE_COLUMNS)
    return cohort, base


def build_analysis_base(spark: SparkSession, base_dir: str, check: bool = True) -> DataFrame:
    """Build, materialise and grain-check the analysis base.

    The base is written once to the shared checkpoint folder (lineage cut, survives
    lost executors); the grain check then reads the written copy, and every late-rate
    table derived from it reuses the same files.
    """
    cohort, base = analysis_base_frame(
        read_table(spark, base_dir, ORDERS), read_table(spark, base_dir, ORDER_ITEMS),
        read_table(spark, base_dir, CUSTOMERS), check=check)
    base = stored(base, "analysis-base")
    if check:
        assert_grain(grain_report(spark, cohort, base))
    return base


def late_delivery_analysis_base(spark: SparkSession, base_dir: str,
                                report_dir: str | None = None) -> DataFrame:
    """One row per delivered order with label, rollup, location and time features.

    The base is built once (guards, checkpoint, grain check) and reused: the
    late-rate tables are derived from it and written as CSV under ``report_dir``
    (default: a fresh folder under the shared checkpoint folder).
    """
    base = build_analysis_base(spark, base_dir)
    report_dir = (report_dir or job_dir(spark, "late_delivery_report")).rstrip("/")
    make_dirs(spark, report_dir)
    write_late_delivery_report_from(base, report_dir)
    return base


LATE_DELIVERY_ANALYSIS_BASE_SQL = f"""WITH {COHORT}, {L._ROLLUP_SQL}
SELECT c.order_id, c.customer_id, c.order_status, c.order_purchase_timestamp, c.order_approved_at,
  c.order_delivered_carrier_date, c.order_delivered_customer_date, c.order_estimated_delivery_date,
  c.is_late, r.item_count, r.seller_count, r.total_price, r.total_freight,
  cu.customer_city, cu.customer_state, c.promised_days,
  CAST(month(c.order_purchase_timestamp) AS INTEGER) AS purchase_month,
  CAST(isodow(c.order_purchase_timestamp) - 1 AS INTEGER) AS purchase_weekday,
  CAST(hour(c.order_purchase_timestamp) AS INTEGER) AS purchase_hour
FROM cohort c LEFT JOIN roll r USING (order_id)
LEFT JOIN customers cu ON c.customer_id IS NOT DISTINCT FROM cu.customer_id"""


def analysis_grain_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort rows, base rows and distinct orders after the joins; fails unless equal."""
    cohort, base = analysis_base_frame(
        read_table(spark, base_dir, ORDERS), read_table(spark, base_dir, ORDER_ITEMS),
        read_table(spark, base_dir, CUSTOMERS), check=False)
    return assert_grain(grain_report(spark, cohort, base))


ANALYSIS_GRAIN_CHECK_SQL = f"""WITH {COHORT}, {L._ROLLUP_SQL},
base AS (SELECT c.order_id FROM cohort c LEFT JOIN roll r USING (order_id)
         LEFT JOIN customers cu ON c.customer_id IS NOT DISTINCT FROM cu.customer_id),
s AS (SELECT (SELECT count(*) FROM cohort) AS cohort_rows, count(*) AS base_rows,
        count(DISTINCT order_id) AS distinct_orders FROM base)
SELECT cohort_rows, base_rows, distinct_orders,
  cohort_rows = base_rows AND base_rows = distinct_orders AS grain_ok FROM s"""


def write_late_delivery_report(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Build the analysis base once and write every late-rate table from it as CSV.

    Returns the folder written for each table.
    """
    return write_late_delivery_report_from(build_analysis_base(spark, base_dir), out_dir)


REPORT_WRITERS = 4


def write_late_delivery_report_from(base: DataFrame, out_dir: str) -> dict[str, str]:
    """Write every late-rate table derived from an analysis base; return their folders."""
    tables = {
        "label_counts": L.label_counts_from_base(base),
        "class_balance": L.class_balance_from_base(base),
        "describe_promised_days": L.describe_from_base(base),
        "non_positive_windows": L.non_positive_windows_from_base(base),
        "late_rate_by_window": L.late_rate_by_window_from_base(base),
        "medians_by_label": L.medians_by_label_from_base(base),
        "late_rate_by_sellers": L.late_rate_by_sellers_from_base(base),
        "late_rate_by_state": L.late_rate_by_state_from_base(base),
        "top_late_states": L.top_late_states_from_base(base),
        "late_rate_by_month": L.late_rate_by_month_from_base(base),
        "late_rate_by_state_and_month": L.late_rate_by_state_and_month_from_base(base),
    }
    # The tables are small, independent jobs over the same materialised base: submit
    # them together so the scheduler runs them side by side.
    from concurrent.futures import ThreadPoolExecutor

    written = {name: f"{out_dir.rstrip('/')}/{name}" for name in tables}
    with ThreadPoolExecutor(max_workers=REPORT_WRITERS) as pool:
        for done in [pool.submit(write_csv_table, df, written[name], True)
                     for name, df in tables.items()]:
            done.result()
    return written


def late_delivery_report(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         ) -> DataFrame:
    """Write the late-delivery report tables from one analysis base; return, per table,
    the folder written and its row count (read back from the written files)."""
    out_dir = (out_dir or job_dir(spark, "late_delivery_report")).rstrip("/")
    make_dirs(spark, out_dir)
    written = write_late_delivery_report(spark, base_dir, out_dir)
    rows = [(name, path, spark.read.option("header", True).option("multiLine", True).option("escape", '"')
             .csv(path).count()) for name, path in written.items()]
    return spark.createDataFrame(rows, "table_name string, path string, rows bigint")


# ---------------------------------------------------------------- all-orders dataset

DATASET_COLUMNS = (
    *O.ORDER_COLUMNS, "target", "item_count", "total_price", "total_freight_value",
    "customer_city", "customer_state", "promised_days", "purchase_month", "purchase_weekday",
    "purchase_hour",
)


def order_dataset_frame(orders_raw: DataFrame, items: DataFrame, customers: DataFrame,
                        check: bool = True) -> DataFrame:
    """Every order with target, item rollup, customer location and time features."""
    typed = O.target_all(O.typed_orders(orders_raw))
    customers = customers.select("customer_id", "customer_city", "customer_state")
    rollup = item_rollup(items)
    if check:
        assert_unique_keys([(typed, "order_id", "shop_orders"),
                            (customers, "customer_id", "customers")])
    with_items = typed.join(rollup, "order_id", "left")
    cust = customers.withColumnRenamed("customer_id", "__cid")
    joined = with_items.join(cust, with_items["customer_id"].eqNullSafe(cust["__cid"]), "left")
    return O.with_time_features(joined.drop("__cid")).select(*DATASET_COLUMNS)


def order_dataset_build(spark: SparkSession, base_dir: str, out_path: str | None = None,
                        ) -> DataFrame:
    """Build the all-orders dataset, write it as headed CSV and return it, from a Parquet
    copy that keeps types and line breaks.

    Fails on a missing or empty input table and when the output's parent folder is
    missing.  ``out_path`` defaults to a fresh folder under the shared checkpoint folder.
    """
    orders = require_rows(read_table(spark, base_dir, ORDERS), "shop_orders")
    items = require_rows(read_table(spark, base_dir, ORDER_ITEMS), "order_items")
    customers = require_rows(read_table(spark, base_dir, CUSTOMERS), "customers")
    dataset = order_dataset_frame(orders, items, customers)
    if out_path is None:
        out_path = job_dir(spark, "order_dataset")
        _make_parent(spark, out_path)
    dataset = stored(dataset, "order-dataset")
    write_csv_table(dataset, out_path)
    return dataset


ORDER_DATASET_BUILD_SQL = f"""WITH {TYPED_ORDERS},
roll AS (SELECT order_id, count(order_item_id) AS item_count,
    coalesce(sum(CAST(price AS DECIMAL(18,2))), 0)::DOUBLE AS total_price,
    coalesce(sum(CAST(freight_value AS DECIMAL(18,2))), 0)::DOUBLE AS total_freight_value
  FROM order_items GROUP BY order_id)
SELECT t.*, CAST(coalesce(t.order_delivered_customer_date > t.order_estimated_delivery_date, false)
    AS TINYINT) AS target,
  r.item_count, r.total_price, r.total_freight_value, cu.customer_city, cu.customer_state,
  date_diff('microsecond', t.order_approved_at, t.order_estimated_delivery_date) / 86400000000.0
    AS promised_days,
  CAST(month(t.order_purchase_timestamp) AS INTEGER) AS purchase_month,
  CAST(isodow(t.order_purchase_timestamp) - 1 AS INTEGER) AS purchase_weekday,
  CAST(hour(t.order_purchase_timestamp) AS INTEGER) AS purchase_hour
FROM typed t LEFT JOIN roll r USING (order_id)
LEFT JOIN customers cu ON t.customer_id IS NOT DISTINCT FROM cu.customer_id"""


def _make_parent(spark: SparkSession, path: str) -> None:
    """Create the parent folder of a job's own output."""
    make_dirs(spark, path.rstrip("/").rsplit("/", 1)[0])


def typed_orders_layer(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       ) -> DataFrame:
    """Write the typed layer of orders, items and customers; return the typed orders.

    Times are parsed to zone-less timestamps (malformed text becomes null); the
    customers table is written unchanged.  Output is Parquet under ``out_dir``
    (default: a fresh folder under the shared checkpoint folder).
    """
    orders = require_rows(read_table(spark, base_dir, ORDERS), "shop_orders")
    items = require_rows(read_table(spark, base_dir, ORDER_ITEMS), "order_items")
    customers = require_rows(read_table(spark, base_dir, CUSTOMERS), "customers")
    out_dir = (out_dir or job_dir(spark, "typed_layer")).rstrip("/")
    typed_items = items.withColumn("shipping_limit_date", parse_time("shipping_limit_date"))
    O.typed_orders(orders).write.mode("overwrite").parquet(f"{out_dir}/{ORDERS}")
    typed_items.write.mode("overwrite").parquet(f"{out_dir}/{ORDER_ITEMS}")
    customers.write.mode("overwrite").parquet(f"{out_dir}/{CUSTOMERS}")
    return spark.read.parquet(f"{out_dir}/{ORDERS}")


TYPED_ORDERS_LAYER_SQL = f"WITH {TYPED_ORDERS} SELECT * FROM typed"
