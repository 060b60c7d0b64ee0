"""Catalogue audits: keys, relationships, fan-out, coverage, profiles and geolocation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope import catalog as C
from parcelscope.functions.numbers import round_half_even
from parcelscope.operators import orders as O
from parcelscope.operators.audit import (
    key_presence, key_uniqueness, orphan_rows, relationship_stats)
from parcelscope.operators.frames import pivot_metrics
from parcelscope.operators.geo import prefix_centroids, trim_outliers
from parcelscope.operators.profile import profile_columns
from parcelscope.sources.tables import CATALOG_TABLES, read_table

PREVIEW_ROWS = 5


def declared_key_uniqueness(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each declared unique key: rows, rows repeating a value (null is a value), unique?"""
    frames = [key_uniqueness(t, read_table(spark, base_dir, t), k) for t, k in C.DECLARED_KEYS]
    return reduce(DataFrame.unionByName, frames)


DECLARED_KEY_UNIQUENESS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS column_name, count(*) AS rows,
  count(*) - count(DISTINCT {k}) - CASE WHEN count(*) FILTER (WHERE {k} IS NULL) > 0 THEN 1 ELSE 0 END
    AS repeated_rows,
  count(*) - count(DISTINCT {k}) - CASE WHEN count(*) FILTER (WHERE {k} IS NULL) > 0 THEN 1 ELSE 0 END = 0
    AS is_unique
FROM {t}""" for t, k in (("shop_orders", "order_id"), ("customers", "customer_id"),
                         ("products", "product_id"), ("sellers", "seller_id"),
                         ("category_translation", "product_category_name")))


def relationship_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orphans, repeated child keys and child rows for the nine foreign-key edges."""
    tables = {t: read_table(spark, base_dir, t) for t in CATALOG_TABLES}
    frames = [relationship_stats(name, tables[ct], ck, tables[pt], pk, drop_null)
              for name, ct, ck, pt, pk, drop_null in C.EDGES]
    return reduce(DataFrame.unionByName, frames)


def _edge_sql(name, ct, ck, pt, pk, drop_null):
    where = f"WHERE {ck} IS NOT NULL" if drop_null else ""
    return f"""SELECT '{name}' AS relationship,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {pt} p WHERE p.{pk} IS NOT DISTINCT FROM c.{ck}))
    AS BIGINT) AS orphans,
  CAST(count(*) - count(DISTINCT {ck}) - CASE WHEN count(*) FILTER (WHERE {ck} IS NULL) > 0 THEN 1 ELSE 0 END
    AS BIGINT) AS repeated_key_rows,
  count(*) AS child_rows
FROM {ct} c {where}"""


RELATIONSHIP_AUDIT_SQL = " UNION ALL ".join(_edge_sql(*e) for e in (
    ("orders_customers", "shop_orders", "customer_id", "customers", "customer_id", False),
    ("items_orders", "order_items", "order_id", "shop_orders", "order_id", False),
    ("payments_orders", "order_payments", "order_id", "shop_orders", "order_id", False),
    ("reviews_orders", "order_reviews", "order_id", "shop_orders", "order_id", False),
    ("items_products", "order_items", "product_id", "products", "product_id", False),
    ("items_sellers", "order_items", "seller_id", "sellers", "seller_id", False),
    ("customers_geolocation", "customers", "customer_zip_code_prefix", "geolocation",
     "geolocation_zip_code_prefix", False),
    ("sellers_geolocation", "sellers", "seller_zip_code_prefix", "geolocation",
     "geolocation_zip_code_prefix", False),
    ("products_categories", "products", "product_category_name", "category_translation",
     "product_category_name", True)))


def order_fanout_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean items and payments per order (orders that have any) and most reviews on one order."""
    def per_order(table, metric):
        return (read_table(spark, base_dir, table).where(F.col("order_id").isNotNull())
                .groupBy("order_id").count().select(F.lit(metric).alias("metric"), "count"))

    counts = (per_order("order_items", "items").unionByName(per_order("order_payments", "payments"))
              .unionByName(per_order("order_reviews", "reviews")))
    per_metric = counts.groupBy("metric").agg(F.avg("count").alias("mean"),
                                              F.max("count").alias("max"))
    long = per_metric.select(
        F.concat("metric", F.lit("_mean")).alias("metric"), F.col("mean").alias("value")
    ).unionByName(per_metric.select(
        F.concat("metric", F.lit("_max")).alias("metric"), F.col("max").cast("double").alias("value")))
    wide = pivot_metrics(long, {"items_mean": "double", "payments_mean": "double",
                                "reviews_max": "bigint"})
    return wide.select(round_half_even(F.col("items_mean")).alias("items_per_order"),
                       round_half_even(F.col("payments_mean")).alias("payments_per_order"),
                       F.col("reviews_max").alias("max_reviews_per_order"))


ORDER_FANOUT_STATS_SQL = """SELECT
  (SELECT round_even(avg(n) * 100, 0) / 100 FROM (SELECT count(*) AS n FROM order_items
     WHERE order_id IS NOT NULL GROUP BY order_id)) AS items_per_order,
  (SELECT round_even(avg(n) * 100, 0) / 100 FROM (SELECT count(*) AS n FROM order_payments
     WHERE order_id IS NOT NULL GROUP BY order_id)) AS payments_per_order,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM order_reviews
     WHERE order_id IS NOT NULL GROUP BY order_id)) AS max_reviews_per_order"""


def repeat_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """People (customer_unique_id) owning more than one customer record."""
    customers = read_table(spark, base_dir, "customers").select(
        "customer_unique_id", "customer_id")
    pairs = customers.where(F.col("customer_unique_id").isNotNull()).distinct()
    per_person = pairs.groupBy("customer_unique_id").agg(
        F.count("customer_id").alias("records"))
    people = per_person.agg(F.count_if(F.col("records") > 1).alias("repeat_people"),
                            F.count(F.lit(1)).alias("people"))
    records = customers.agg(F.count_distinct("customer_id").alias("records"))
    long = (people.select(F.inline(F.array(
        F.struct(F.lit("repeat_people").alias("metric"), F.col("repeat_people").cast("double").alias("value")),
        F.struct(F.lit("people").alias("metric"), F.col("people").cast("double").alias("value")))))
        .unionByName(records.select(F.lit("records").alias("metric"),
                                    F.col("records").cast("double").alias("value"))))
    return pivot_metrics(long, {"repeat_people": "bigint", "people": "bigint", "records": "bigint"})


REPEAT_CUSTOMERS_SQL = """SELECT
  (SELECT count(*) FROM (SELECT customer_unique_id FROM customers WHERE customer_unique_id IS NOT NULL
     GROUP BY 1 HAVING count(DISTINCT customer_id) > 1)) AS repeat_people,
  (SELECT count(DISTINCT customer_unique_id) FROM customers) AS people,
  (SELECT count(DISTINCT customer_id) FROM customers) AS records"""


def untranslated_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product categories without an English name, with their product counts."""
    products = read_table(spark, base_dir, "products").where(
        F.col("product_category_name").isNotNull())
    names = read_table(spark, base_dir, "category_translation").select("product_category_name")
    # Null categories are removed above, so plain equality is exact; the translation
    # table is a small lookup, broadcast after a check of its size.
    missing = products.join(names, "product_category_name", "left_anti")
    return (missing.groupBy("product_category_name").agg(F.count(F.lit(1)).alias("products"))
            .orderBy("product_category_name"))


UNTRANSLATED_CATEGORIES_SQL = """SELECT product_category_name, count(*) AS products FROM products
WHERE product_category_name IS NOT NULL AND product_category_name NOT IN
  (SELECT product_category_name FROM category_translation WHERE product_category_name IS NOT NULL)
GROUP BY 1 ORDER BY 1"""


def zip_prefix_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer and seller rows whose zip prefix has no geolocation point."""
    geo = read_table(spark, base_dir, "geolocation")

    def side(name, table, col):
        keys = key_presence(read_table(spark, base_dir, table), col, geo,
                            "geolocation_zip_code_prefix")
        return keys.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(~F.col("has_parent"), F.col("n"))), F.lit(0))
            .cast("bigint").alias("orphan_rows"),
            F.count_if(~F.col("has_parent") & F.col("k").isNotNull()).cast("bigint")
            .alias("orphan_prefixes"),
        ).select(F.lit(name).alias("side"), "rows", "orphan_rows", "orphan_prefixes")

    return side("customers", "customers", "customer_zip_code_prefix").unionByName(
        side("sellers", "sellers", "seller_zip_code_prefix"))


ZIP_PREFIX_COVERAGE_SQL = """SELECT 'customers' AS side, count(*) AS rows,
  count(*) FILTER (WHERE customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation))
    AS orphan_rows,
  count(DISTINCT customer_zip_code_prefix) FILTER (WHERE customer_zip_code_prefix NOT IN
    (SELECT geolocation_zip_code_prefix FROM geolocation)) AS orphan_prefixes
FROM customers
UNION ALL SELECT 'sellers', count(*),
  count(*) FILTER (WHERE seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation)),
  count(DISTINCT seller_zip_code_prefix) FILTER (WHERE seller_zip_code_prefix NOT IN
    (SELECT geolocation_zip_code_prefix FROM geolocation))
FROM sellers"""


def preview_orders(spark: SparkSession, base_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The ``n`` raw orders with the smallest order ids (a top-k, not a full sort)."""
    return read_table(spark, base_dir, "shop_orders").select(*O.ORDER_COLUMNS).orderBy(
        F.asc_nulls_last("order_id")).limit(n)


PREVIEW_ORDERS_SQL = f"""SELECT * FROM shop_orders ORDER BY order_id NULLS LAST LIMIT {PREVIEW_ROWS}"""


def orphan_item_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item rows naming an order absent from the orders table (repeats kept)."""
    items = read_table(spark, base_dir, "order_items")
    orders = read_table(spark, base_dir, "shop_orders")
    return orphan_rows(items, "order_id", orders, "order_id").select(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
        "price", "freight_value")


ORPHAN_ITEM_ROWS_SQL = """SELECT i.* FROM order_items i WHERE NOT EXISTS
  (SELECT 1 FROM shop_orders o WHERE o.order_id IS NOT DISTINCT FROM i.order_id)"""


def order_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per stored status text, with whether it is a known status; largest first."""
    orders = read_table(spark, base_dir, "shop_orders")
    return (orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
            .withColumn("known", F.coalesce(F.col("order_status").isin(list(O.ORDER_STATUSES)),
                                            F.lit(False)))
            .orderBy(F.desc("orders"), F.asc_nulls_first("order_status")))


ORDER_STATUS_COUNTS_SQL = """SELECT order_status, count(*) AS orders,
  coalesce(order_status IN ('delivered', 'invoiced', 'shipped', 'processing', 'unavailable',
    'canceled', 'created', 'approved'), false) AS known
FROM shop_orders GROUP BY 1 ORDER BY orders DESC, order_status NULLS FIRST"""


def raw_orders_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of every column of the raw orders table, as stored."""
    return profile_columns(read_table(spark, base_dir, "shop_orders"))


def _profile_sql(cols):
    parts = []
    for c in cols:
        parts.append(f"""SELECT '{c}' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) FILTER (WHERE trim({c}) = '') AS empty,
  count(DISTINCT {c}) AS distinct_values, min({c}) AS min_value, max({c}) AS max_value,
  (SELECT {c} FROM shop_orders WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    AS top_value,
  (SELECT count(*) FROM shop_orders WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1)
    AS top_count,
  CAST(min(length({c})) AS INTEGER) AS min_length, CAST(max(length({c})) AS INTEGER) AS max_length,
  avg(length({c})) AS mean_length,
  (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders))
    AS duplicate_rows
FROM shop_orders""")
    return " UNION ALL ".join(parts)


RAW_ORDERS_PROFILE_SQL = _profile_sql(O.ORDER_COLUMNS)


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and columns of every raw table, plus the delivered cohort's size."""
    frames = []
    for t in CATALOG_TABLES:
        df = read_table(spark, base_dir, t)
        frames.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count")))
    cohort = O.delivered_cohort(read_table(spark, base_dir, "shop_orders"))
    frames.append(cohort.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("delivered_cohort").alias("table_name"), "row_count",
        F.lit(len(cohort.columns)).cast("int").alias("column_count")))
    return reduce(DataFrame.unionByName, frames)


def _table_counts_sql():
    from parcelscope.plans.sqlparts import COHORT

    counts = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*) AS row_count, "
        f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS column_count FROM {t}"
        for t in CATALOG_TABLES)
    return (f"WITH {COHORT} {counts} UNION ALL SELECT 'delivered_cohort', count(*), 8 FROM cohort")


TABLE_ROW_COUNTS_SQL = _table_counts_sql()


def zip_prefix_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """One in-country coordinate per zip prefix from its distinct points."""
    return prefix_centroids(read_table(spark, base_dir, "geolocation"), C.LAT_RANGE,
                            C.LNG_RANGE).orderBy("geolocation_zip_code_prefix")


ZIP_PREFIX_CENTROIDS_SQL = """SELECT geolocation_zip_code_prefix, count(*) AS points,
  avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng,
  count(DISTINCT geolocation_state) AS states
FROM (SELECT DISTINCT * FROM geolocation)
WHERE geolocation_lat BETWEEN -34.0 AND 6.0 AND geolocation_lng BETWEEN -74.0 AND -32.0
GROUP BY 1 ORDER BY 1"""


def zip_centroid_outlier_trim(spark: SparkSession, base_dir: str,
                              max_deviation: float = 3.0) -> DataFrame:
    """Robust coordinate per zip prefix by iteratively dropping far points."""
    return trim_outliers(read_table(spark, base_dir, "geolocation"), max_deviation)


def customer_state_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stated customer state: customers whose zip prefix's points mostly lie in
    another state.

    A prefix's state is the most frequent ``geolocation_state`` among its distinct
    points (ties to the smallest code).  Customers whose prefix has no points are not
    judged.  Both sides are reduced to one row per prefix before they meet.
    """
    geo = read_table(spark, base_dir, "geolocation").select(
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city",
        "geolocation_state").distinct()
    votes = geo.groupBy("geolocation_zip_code_prefix", "geolocation_state").agg(
        F.count(F.lit(1)).alias("n"))
    top = votes.groupBy("geolocation_zip_code_prefix").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("geolocation_state").alias("s")))
        .alias("t")).select(F.col("geolocation_zip_code_prefix").alias("zip"),
                            F.col("t.s").alias("zip_state"))
    customers = read_table(spark, base_dir, "customers").select(
        "customer_state", F.col("customer_zip_code_prefix").alias("zip"))
    judged = customers.join(top, "zip", "inner")
    return judged.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("customer_state") != F.col("zip_state")).alias("mismatched"),
    ).withColumn("mismatch_pct", round_half_even(F.col("mismatched") * F.lit(100.0) / F.col("customers"))
                 ).orderBy("customer_state")


CUSTOMER_STATE_MISMATCH_SQL = """WITH g AS (SELECT DISTINCT * FROM geolocation),
v AS (SELECT geolocation_zip_code_prefix AS zip, geolocation_state AS s, count(*) AS n FROM g GROUP BY 1, 2),
t AS (SELECT zip, arg_min(s, (-n, s)) AS zip_state FROM v GROUP BY zip)
SELECT customer_state, count(*) AS customers,
  count(*) FILTER (WHERE customer_state <> zip_state) AS mismatched,
  round_even(CAST(count(*) FILTER (WHERE customer_state <> zip_state) AS DOUBLE) * 100.0 / count(*) * 100, 0) / 100
    AS mismatch_pct
FROM customers c JOIN t ON c.customer_zip_code_prefix = t.zip
GROUP BY customer_state ORDER BY customer_state"""
