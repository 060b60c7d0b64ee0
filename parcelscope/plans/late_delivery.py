"""Late-delivery analysis: cohort tables, grouped late rates and summary statistics.

Every job reads the raw tables under ``base_dir`` and returns a DataFrame.  The
``*_from_base`` functions compute a table from an analysis base (one row per
delivered order), so :func:`late_delivery_report` can build the base once and derive
every table from it; the single-table jobs build only the joins their table needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelscope.functions.labels import (
    group_size_label, outcome_label, seller_group)
from parcelscope.functions.numbers import money_sum, round_half_even
from parcelscope.functions.times import day_fraction_between, month_start, parse_time
from parcelscope.operators import orders as O
from parcelscope.operators.frames import pivot_metrics, stack_metrics
from parcelscope.operators.quantiles import approx_quantiles, exact_quantiles
from parcelscope.operators.rates import at_least, rate_table
from parcelscope.operators.rollups import item_rollup_sellers
from parcelscope.plans.sqlparts import COHORT, TYPED_ORDERS, pct, ts
from parcelscope.sources.tables import (
    CATEGORY_TRANSLATION, CUSTOMERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS, ORDERS,
    PRODUCTS, SELLERS, read_table)

MIN_STATE_ORDERS = 100
MIN_SELLER_ORDERS = 30
TOP_STATES = 10
UNKNOWN_CATEGORY = "unknown"
APPROX_PROBS = (0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9)


def _orders(spark, base_dir):
    return read_table(spark, base_dir, ORDERS)


def _cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered cohort with ``is_late`` and ``promised_days``."""
    return O.label_cohort(_orders(spark, base_dir)).withColumn("promised_days", O.promised_days())


def _customers_state(spark, base_dir):
    return read_table(spark, base_dir, CUSTOMERS).select("customer_id", "customer_state")


def _with_state(spark, base_dir, cohort):
    """Cohort orders that have a customer, with that customer's state."""
    return (cohort.join(_customers_state(spark, base_dir), "customer_id", "inner")
            .where(F.col("customer_state").isNotNull()))


# ---------------------------------------------------------------- cohort tables

def delivered_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders usable for late-delivery history, all eight columns, times parsed."""
    return O.delivered_cohort(_orders(spark, base_dir))


DELIVERED_COHORT_SQL = f"""WITH {COHORT}
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
  order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM cohort"""


def late_label_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each delivered-cohort order with ``is_late`` (delivery strictly after the estimate)."""
    return O.label_cohort(_orders(spark, base_dir)).select("order_id", "is_late")


LATE_LABEL_COHORT_SQL = f"WITH {COHORT} SELECT order_id, is_late FROM cohort"


def late_label_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order with ``target``: 1 if delivered after the estimate, else 0 (never null)."""
    typed = O.typed_orders(_orders(spark, base_dir))
    return O.target_all(typed).select("order_id", "target")


LATE_LABEL_ALL_SQL = f"""WITH {TYPED_ORDERS}
SELECT order_id, CAST(coalesce(order_delivered_customer_date > order_estimated_delivery_date,
  false) AS TINYINT) AS target FROM typed"""


def order_time_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order with promised window and purchase month, weekday (Monday 0) and hour."""
    typed = O.typed_orders(_orders(spark, base_dir))
    return O.with_time_features(typed).select(
        "order_id", "promised_days", "purchase_month", "purchase_weekday", "purchase_hour")


ORDER_TIME_FEATURES_SQL = f"""WITH {TYPED_ORDERS}
SELECT order_id,
  date_diff('microsecond', order_approved_at, order_estimated_delivery_date) / 86400000000.0
    AS promised_days,
  CAST(month(order_purchase_timestamp) AS INTEGER) AS purchase_month,
  CAST(isodow(order_purchase_timestamp) - 1 AS INTEGER) AS purchase_weekday,
  CAST(hour(order_purchase_timestamp) AS INTEGER) AS purchase_hour
FROM typed"""


def promised_days_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort orders with a positive promised window and its right-closed day bin."""
    return O.with_promised_bucket(_cohort(spark, base_dir)).select(
        "order_id", "promised_days", "bucket", "bucket_label")


_BUCKET_SQL = """CASE WHEN promised_days > 0 AND promised_days <= 7 THEN 1
    WHEN promised_days > 7 AND promised_days <= 14 THEN 2
    WHEN promised_days > 14 AND promised_days <= 21 THEN 3
    WHEN promised_days > 21 AND promised_days <= 30 THEN 4
    WHEN promised_days > 30 THEN 5 END"""
_BUCKET_LABEL_SQL = "['<=7', '8-14', '15-21', '22-30', '>30'][bucket]"

PROMISED_DAYS_BUCKET_SQL = f"""WITH {COHORT},
b AS (SELECT order_id, promised_days, CAST({_BUCKET_SQL} AS INTEGER) AS bucket
      FROM cohort WHERE promised_days > 0)
SELECT order_id, promised_days, bucket, {_BUCKET_LABEL_SQL} AS bucket_label FROM b"""


# ---------------------------------------------------------------- counts and shares

def label_counts_from_base(base: DataFrame) -> DataFrame:
    return (base.groupBy("is_late").agg(F.count(F.lit(1)).alias("orders"))
            .orderBy(F.desc("orders"), F.asc_nulls_first("is_late")))


def label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort orders per late-label value, largest first."""
    return label_counts_from_base(O.label_cohort(_orders(spark, base_dir)))


LABEL_COUNTS_SQL = f"""WITH {COHORT}
SELECT is_late, count(*) AS orders FROM cohort GROUP BY is_late
ORDER BY orders DESC, is_late NULLS FIRST"""


def class_balance_from_base(base: DataFrame) -> DataFrame:
    counts = base.groupBy("is_late").agg(F.count(F.lit(1)).alias("orders"))
    # The window spans the two or three label rows left after the aggregation.
    total = F.sum("orders").over(Window.partitionBy())
    return (counts.select(
        outcome_label(F.col("is_late")).alias("outcome"), "orders",
        round_half_even(F.col("orders") * F.lit(100.0) / total).alias("share_pct"))
        .orderBy(F.desc("orders"), "outcome"))


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and percentage share of on-time and late orders in the cohort."""
    return class_balance_from_base(O.label_cohort(_orders(spark, base_dir)))


CLASS_BALANCE_SQL = f"""WITH {COHORT},
c AS (SELECT is_late, count(*) AS orders FROM cohort GROUP BY is_late)
SELECT CASE is_late WHEN 0 THEN 'on_time' WHEN 1 THEN 'late' END AS outcome, orders,
  {pct('orders', 'sum(orders) OVER ()')} AS share_pct
FROM c ORDER BY orders DESC, outcome"""


def describe_from_base(base: DataFrame, column: str = "promised_days") -> DataFrame:
    stats = base.agg(
        F.count(column).alias("count"), F.avg(column).alias("mean"),
        F.stddev_samp(column).alias("std"), F.min(column).alias("min"),
        F.max(column).alias("max"))
    long = stack_metrics(stats, {c: F.col(c) for c in ("count", "mean", "std", "min", "max")})
    quarts = exact_quantiles(base, column, (0.25, 0.5, 0.75))
    long = long.unionByName(quarts.select(
        F.concat(F.lit("p"), (F.col("p") * 100).cast("int").cast("string")).alias("metric"),
        F.col("quantile").alias("value")))
    return pivot_metrics(long, {"count": "bigint", "mean": "double", "std": "double",
                                "min": "double", "p25": "double", "p50": "double",
                                "p75": "double", "max": "double"})


def describe_promised_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of the promised window."""
    return describe_from_base(_cohort(spark, base_dir))


DESCRIBE_PROMISED_DAYS_SQL = f"""WITH {COHORT}
SELECT count(promised_days) AS count, avg(promised_days) AS mean,
  stddev_samp(promised_days) AS std, min(promised_days) AS min,
  quantile_cont(promised_days, 0.25) AS p25, quantile_cont(promised_days, 0.5) AS p50,
  quantile_cont(promised_days, 0.75) AS p75, max(promised_days) AS max
FROM cohort"""


def non_positive_windows_from_base(base: DataFrame) -> DataFrame:
    return base.agg(F.count_if(F.col("promised_days") <= 0).alias("non_positive"))


def non_positive_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort orders whose promised window is zero or negative (null not counted)."""
    return non_positive_windows_from_base(_cohort(spark, base_dir))


NON_POSITIVE_WINDOWS_SQL = f"""WITH {COHORT}
SELECT CAST(count(*) FILTER (WHERE promised_days <= 0) AS BIGINT) AS non_positive FROM cohort"""


# ---------------------------------------------------------------- late rates

_RATE_SQL = f"count(*) AS orders, CAST(sum(is_late) AS BIGINT) AS late, {pct('sum(is_late)', 'count(*)')} AS late_pct"


def late_rate_by_window_from_base(base: DataFrame) -> DataFrame:
    binned = O.with_promised_bucket(base)
    return (rate_table(binned, ["bucket", "bucket_label"])
            .select("bucket", "bucket_label", "orders", "late", "late_pct").orderBy("bucket"))


def late_rate_by_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late rate per right-closed promised-window bin, positive windows only."""
    return late_rate_by_window_from_base(_cohort(spark, base_dir))


LATE_RATE_BY_WINDOW_SQL = f"""WITH {COHORT},
b AS (SELECT is_late, CAST({_BUCKET_SQL} AS INTEGER) AS bucket FROM cohort WHERE promised_days > 0)
SELECT bucket, {_BUCKET_LABEL_SQL} AS bucket_label, {_RATE_SQL}
FROM b GROUP BY bucket ORDER BY bucket"""


_MEASURES = ("item_count", "seller_count", "total_price", "total_freight")


def medians_by_label_from_base(base: DataFrame) -> DataFrame:
    long = stack_metrics(base, {m: F.col(m) for m in _MEASURES}, keys=["is_late"])
    # Labels whose orders all lack items keep their row, with null medians.
    med = exact_quantiles(long, "value", (0.5,), group_cols=["is_late", "metric"],
                          keep_empty_groups=True)
    out = med.groupBy("is_late").agg(*[
        round_half_even(F.max(F.when(F.col("metric") == m, F.col("quantile"))))
        .alias(f"median_{m}") for m in _MEASURES])
    return out.orderBy("is_late")


def medians_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact medians of item count, seller count, price and freight totals per label.

    Orders without items carry null measures and are skipped by the medians.
    """
    cohort = O.label_cohort(_orders(spark, base_dir))
    rollup = item_rollup_sellers(read_table(spark, base_dir, ORDER_ITEMS))
    return medians_by_label_from_base(cohort.join(rollup, "order_id", "left"))


_ROLLUP_SQL = """roll AS (
  SELECT order_id, count(order_item_id) AS item_count, count(DISTINCT seller_id) AS seller_count,
    coalesce(sum(CAST(price AS DECIMAL(18,2))), 0)::DOUBLE AS total_price,
    coalesce(sum(CAST(freight_value AS DECIMAL(18,2))), 0)::DOUBLE AS total_freight
  FROM order_items GROUP BY order_id)"""

MEDIANS_BY_LABEL_SQL = f"""WITH {COHORT}, {_ROLLUP_SQL},
base AS (SELECT c.is_late, r.* FROM cohort c LEFT JOIN roll r USING (order_id))
SELECT is_late,
  round_even(median(item_count) * 100, 0) / 100 AS median_item_count,
  round_even(median(seller_count) * 100, 0) / 100 AS median_seller_count,
  round_even(median(total_price) * 100, 0) / 100 AS median_total_price,
  round_even(median(total_freight) * 100, 0) / 100 AS median_total_freight
FROM base GROUP BY is_late ORDER BY is_late"""


def late_rate_by_sellers_from_base(base: DataFrame) -> DataFrame:
    grouped = base.withColumn("seller_group", seller_group(F.col("seller_count")))
    return (rate_table(grouped, "seller_group")
            .withColumn("group_label", group_size_label(F.col("seller_group"), F.col("orders")))
            .select("seller_group", "orders", "late", "late_pct", "group_label")
            .orderBy("seller_group"))


def late_rate_by_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late rate of single-seller versus multi-seller orders (no items counts as single)."""
    cohort = O.label_cohort(_orders(spark, base_dir))
    sellers = (read_table(spark, base_dir, ORDER_ITEMS).groupBy("order_id")
               .agg(F.count_distinct("seller_id").alias("seller_count")))
    return late_rate_by_sellers_from_base(cohort.join(sellers, "order_id", "left"))


LATE_RATE_BY_SELLERS_SQL = f"""WITH {COHORT},
s AS (SELECT order_id, count(DISTINCT seller_id) AS seller_count FROM order_items GROUP BY order_id),
g AS (SELECT c.is_late, CASE WHEN s.seller_count > 1 THEN 'multi' ELSE 'single' END AS seller_group
      FROM cohort c LEFT JOIN s USING (order_id)),
r AS (SELECT seller_group, {_RATE_SQL} FROM g GROUP BY seller_group)
SELECT seller_group, orders, late, late_pct,
  seller_group || chr(10) || '(n=' || replace(format('{{:,}}', orders), ',', '.') || ')' AS group_label
FROM r ORDER BY seller_group"""


def late_rate_by_state_from_base(base: DataFrame, min_orders: int = MIN_STATE_ORDERS,
                                 ) -> DataFrame:
    rates = rate_table(base.where(F.col("customer_state").isNotNull()), "customer_state",
                       keep_rate=True)
    return (at_least(rates, "orders", min_orders)
            .orderBy(F.desc("_rate"), F.asc("customer_state"))
            .select("customer_state", "orders", "late", "late_pct"))


def late_rate_by_state(spark: SparkSession, base_dir: str, min_orders: int = MIN_STATE_ORDERS,
                       ) -> DataFrame:
    """Late rate per customer state with at least ``min_orders`` cohort orders, worst first."""
    base = _with_state(spark, base_dir, O.label_cohort(_orders(spark, base_dir)))
    return late_rate_by_state_from_base(base, min_orders)


_STATE_RATES_SQL = f"""{COHORT},
s AS (SELECT customer_state, {_RATE_SQL}, CAST(sum(is_late) AS DOUBLE) / count(*) AS rate
      FROM cohort JOIN customers USING (customer_id)
      WHERE customer_state IS NOT NULL GROUP BY customer_state)"""

LATE_RATE_BY_STATE_SQL = f"""WITH {_STATE_RATES_SQL}
SELECT customer_state, orders, late, late_pct FROM s WHERE orders >= {MIN_STATE_ORDERS}
ORDER BY rate DESC, customer_state"""


def top_late_states_from_base(base: DataFrame, min_orders: int = MIN_STATE_ORDERS,
                              top: int = TOP_STATES) -> DataFrame:
    rates = rate_table(base.where(F.col("customer_state").isNotNull()), "customer_state",
                       keep_rate=True)
    ranked = (at_least(rates, "orders", min_orders)
              .orderBy(F.desc("_rate"), F.asc("customer_state")).limit(top))
    # The ranking window runs over at most ``top`` rows.
    order = Window.orderBy(F.desc("_rate"), F.asc("customer_state"))
    return (ranked.withColumn("rank", F.row_number().over(order).cast("int"))
            .select("rank", "customer_state", "orders", "late", "late_pct").orderBy("rank"))


def top_late_states(spark: SparkSession, base_dir: str, min_orders: int = MIN_STATE_ORDERS,
                    top: int = TOP_STATES) -> DataFrame:
    """The ``top`` states by unrounded late rate among states with enough orders."""
    base = _with_state(spark, base_dir, O.label_cohort(_orders(spark, base_dir)))
    return top_late_states_from_base(base, min_orders, top)


TOP_LATE_STATES_SQL = f"""WITH {_STATE_RATES_SQL}
SELECT CAST(row_number() OVER (ORDER BY rate DESC, customer_state) AS INTEGER) AS rank,
  customer_state, orders, late, late_pct
FROM s WHERE orders >= {MIN_STATE_ORDERS} ORDER BY rank LIMIT {TOP_STATES}"""


def late_rate_by_month_from_base(base: DataFrame) -> DataFrame:
    monthly = base.withColumn("purchase_month", F.month(O.PURCHASED))
    return (rate_table(monthly.where(F.col("purchase_month").isNotNull()), "purchase_month")
            .orderBy("purchase_month"))


def late_rate_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late rate per calendar month of purchase, years pooled."""
    return late_rate_by_month_from_base(O.label_cohort(_orders(spark, base_dir)))


LATE_RATE_BY_MONTH_SQL = f"""WITH {COHORT}
SELECT CAST(month(order_purchase_timestamp) AS INTEGER) AS purchase_month, {_RATE_SQL}
FROM cohort WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1 ORDER BY 1"""


def late_rate_by_state_and_month_from_base(base: DataFrame) -> DataFrame:
    monthly = base.withColumn("purchase_month", month_start(O.PURCHASED))
    keep = monthly.where(F.col("customer_state").isNotNull() & F.col("purchase_month").isNotNull())
    return rate_table(keep, ["customer_state", "purchase_month"]).orderBy(
        "customer_state", "purchase_month")


def late_rate_by_state_and_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late rate per customer state and purchase month (first day of the month)."""
    base = _with_state(spark, base_dir, O.label_cohort(_orders(spark, base_dir)))
    return late_rate_by_state_and_month_from_base(base)


LATE_RATE_BY_STATE_AND_MONTH_SQL = f"""WITH {COHORT}
SELECT customer_state, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month,
  {_RATE_SQL}
FROM cohort JOIN customers USING (customer_id)
WHERE customer_state IS NOT NULL AND order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2"""


def late_rate_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late rate per English category of the items in cohort orders.

    An order counts once per category it has items in; a missing product, a null
    category or a missing translation gives ``unknown``.  Skewed partitions of popular
    products are split by adaptive execution.
    """
    cohort = O.label_cohort(_orders(spark, base_dir)).select("order_id", "is_late")
    items = read_table(spark, base_dir, ORDER_ITEMS).select("order_id", "product_id")
    products = read_table(spark, base_dir, PRODUCTS).select("product_id", "product_category_name")
    names = read_table(spark, base_dir, CATEGORY_TRANSLATION).select(
        "product_category_name", "product_category_name_english")
    cats = (items.join(products, "product_id", "left").join(names, "product_category_name", "left")
            .select("order_id", F.coalesce("product_category_name_english",
                                           F.lit(UNKNOWN_CATEGORY)).alias("category"))
            .distinct())
    labelled = cats.join(cohort, "order_id", "inner")
    return rate_table(labelled, "category").orderBy("category")


LATE_RATE_BY_CATEGORY_SQL = f"""WITH {COHORT},
cats AS (SELECT DISTINCT i.order_id,
           coalesce(t.product_category_name_english, 'unknown') AS category
         FROM order_items i LEFT JOIN products p ON i.product_id = p.product_id
         LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name)
SELECT category, {_RATE_SQL} FROM cats JOIN cohort USING (order_id)
GROUP BY category ORDER BY category"""


def late_rate_by_seller(spark: SparkSession, base_dir: str,
                        min_orders: int = MIN_SELLER_ORDERS) -> DataFrame:
    """Late rate per seller with at least ``min_orders`` cohort orders, worst first.

    (order, seller) pairs are de-duplicated with a partial aggregate before the join,
    and the per-seller count aggregates map-side, so the seller on a tenth of all
    items adds one row per task to the shuffle.
    """
    cohort = O.label_cohort(_orders(spark, base_dir)).select("order_id", "is_late")
    pairs = read_table(spark, base_dir, ORDER_ITEMS).select("order_id", "seller_id").distinct()
    rates = rate_table(pairs.join(cohort, "order_id", "inner"), "seller_id", keep_rate=True)
    return (at_least(rates, "orders", min_orders)
            .orderBy(F.desc("_rate"), F.asc("seller_id"))
            .select("seller_id", "orders", "late", "late_pct"))


LATE_RATE_BY_SELLER_SQL = f"""WITH {COHORT},
p AS (SELECT DISTINCT order_id, seller_id FROM order_items),
s AS (SELECT seller_id, {_RATE_SQL}, CAST(sum(is_late) AS DOUBLE) / count(*) AS rate
      FROM p JOIN cohort USING (order_id) GROUP BY seller_id)
SELECT seller_id, orders, late, late_pct FROM s WHERE orders >= {MIN_SELLER_ORDERS}
ORDER BY rate DESC, seller_id"""


def late_rate_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late rate per (seller state, customer state) route; an order counts once per route."""
    cohort = _with_state(spark, base_dir, O.label_cohort(_orders(spark, base_dir))).select(
        "order_id", "is_late", "customer_state")
    items = read_table(spark, base_dir, ORDER_ITEMS).select("order_id", "seller_id")
    sellers = read_table(spark, base_dir, SELLERS).select("seller_id", "seller_state")
    routes = (items.join(sellers, "seller_id", "inner")
              .where(F.col("seller_state").isNotNull())
              .select("order_id", "seller_state").distinct())
    labelled = routes.join(cohort, "order_id", "inner")
    return rate_table(labelled, ["seller_state", "customer_state"]).orderBy(
        "seller_state", "customer_state")


LATE_RATE_BY_ROUTE_SQL = f"""WITH {COHORT},
r AS (SELECT DISTINCT i.order_id, s.seller_state FROM order_items i
      JOIN sellers s ON i.seller_id = s.seller_id
      WHERE s.seller_state IS NOT NULL),
c AS (SELECT order_id, is_late, customer_state FROM cohort JOIN customers USING (customer_id)
      WHERE customer_state IS NOT NULL)
SELECT seller_state, customer_state, {_RATE_SQL} FROM r JOIN c USING (order_id)
GROUP BY 1, 2 ORDER BY 1, 2"""


def review_score_by_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean review score and share of scores <= 2 for late versus on-time orders."""
    cohort = O.label_cohort(_orders(spark, base_dir)).select("order_id", "is_late")
    reviews = read_table(spark, base_dir, ORDER_REVIEWS).distinct()
    joined = reviews.select("order_id", "review_score").join(cohort, "order_id", "inner")
    out = joined.groupBy("is_late").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("mean_score"),
        F.count_if(F.col("review_score") <= 2).alias("low"))
    return out.select(
        "is_late", "reviews", "mean_score",
        round_half_even(F.col("low") * F.lit(100.0) / F.col("reviews")).alias("low_share_pct"),
    ).orderBy("is_late")


REVIEW_SCORE_BY_LATENESS_SQL = f"""WITH {COHORT},
r AS (SELECT DISTINCT * FROM order_reviews)
SELECT is_late, count(*) AS reviews, avg(review_score) AS mean_score,
  {pct('count(*) FILTER (WHERE review_score <= 2)', 'count(*)')} AS low_share_pct
FROM r JOIN cohort USING (order_id) GROUP BY is_late ORDER BY is_late"""


def late_rate_by_payment_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late rate per payment type used on cohort orders (each type once per order)."""
    cohort = O.label_cohort(_orders(spark, base_dir)).select("order_id", "is_late")
    kinds = read_table(spark, base_dir, ORDER_PAYMENTS).select("order_id", "payment_type").distinct()
    return rate_table(kinds.join(cohort, "order_id", "inner"), "payment_type").orderBy(
        "payment_type")


LATE_RATE_BY_PAYMENT_TYPE_SQL = f"""WITH {COHORT},
k AS (SELECT DISTINCT order_id, payment_type FROM order_payments)
SELECT payment_type, {_RATE_SQL} FROM k JOIN cohort USING (order_id)
GROUP BY payment_type ORDER BY payment_type"""


def monthly_order_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, delivered orders, items and goods value per purchase month."""
    orders = _orders(spark, base_dir).select(
        "order_id", "order_status",
        month_start(parse_time("order_purchase_timestamp")).alias("purchase_month"))
    orders = orders.where(F.col("purchase_month").isNotNull())
    per_order = read_table(spark, base_dir, ORDER_ITEMS).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.col("price").cast("decimal(18,2)")).alias("value"))
    joined = orders.join(per_order, "order_id", "left")
    return joined.groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status") == O.DELIVERED_STATUS).alias("delivered"),
        F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("double").alias("goods_value"),
    ).orderBy("purchase_month")


MONTHLY_ORDER_VOLUME_SQL = f"""WITH {TYPED_ORDERS},
po AS (SELECT order_id, count(*) AS items, sum(CAST(price AS DECIMAL(18,2))) AS value
       FROM order_items GROUP BY order_id)
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month,
  count(*) AS orders, count(*) FILTER (WHERE order_status = 'delivered') AS delivered,
  CAST(coalesce(sum(items), 0) AS BIGINT) AS items,
  CAST(coalesce(sum(value), 0) AS DOUBLE) AS goods_value
FROM typed LEFT JOIN po USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1 ORDER BY 1"""


def delivery_delay_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Among late cohort orders per customer state: count, mean and max days late."""
    late = O.label_cohort(_orders(spark, base_dir)).where(F.col("is_late") == 1)
    late = late.withColumn("days_late", day_fraction_between(O.ESTIMATED, O.DELIVERED))
    with_state = _with_state(spark, base_dir, late)
    return with_state.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("late"), F.avg("days_late").alias("mean_days_late"),
        F.max("days_late").alias("max_days_late")).orderBy("customer_state")


DELIVERY_DELAY_BY_STATE_SQL = f"""WITH {COHORT},
l AS (SELECT customer_id, date_diff('microsecond', order_estimated_delivery_date,
        order_delivered_customer_date) / 86400000000.0 AS days_late
      FROM cohort WHERE is_late = 1)
SELECT customer_state, count(*) AS late, avg(days_late) AS mean_days_late,
  max(days_late) AS max_days_late
FROM l JOIN customers USING (customer_id) WHERE customer_state IS NOT NULL
GROUP BY 1 ORDER BY 1"""


def seller_handover_compliance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per seller: items of delivered orders handed to the carrier after the shipping limit."""
    orders = _orders(spark, base_dir).where(
        (F.col("order_status") == O.DELIVERED_STATUS) & F.col(O.CARRIER).isNotNull())
    orders = orders.select("order_id", parse_time(O.CARRIER).alias("carrier_at")).where(
        F.col("carrier_at").isNotNull())
    items = read_table(spark, base_dir, ORDER_ITEMS).select(
        "order_id", "seller_id", parse_time("shipping_limit_date").alias("limit_at")).where(
        F.col("limit_at").isNotNull())
    joined = items.join(orders, "order_id", "inner").withColumn(
        "late_handover", (F.col("carrier_at") > F.col("limit_at")).cast("tinyint"))
    return (rate_table(joined, "seller_id", label="late_handover", size="items",
                       hits="late_handover", pct="late_handover_pct")
            .orderBy("seller_id"))


SELLER_HANDOVER_COMPLIANCE_SQL = f"""WITH {TYPED_ORDERS},
i AS (SELECT order_id, seller_id, {ts('shipping_limit_date')} AS limit_at FROM order_items)
SELECT seller_id, count(*) AS items,
  CAST(sum(CAST(o.order_delivered_carrier_date > i.limit_at AS INTEGER)) AS BIGINT) AS late_handover,
  {pct('sum(CAST(o.order_delivered_carrier_date > i.limit_at AS INTEGER))', 'count(*)')}
    AS late_handover_pct
FROM i JOIN typed o USING (order_id)
WHERE o.order_status = 'delivered' AND o.order_delivered_carrier_date IS NOT NULL
  AND i.limit_at IS NOT NULL
GROUP BY seller_id ORDER BY seller_id"""


# ---------------------------------------------------------------- approximate statistics

def approx_promised_days_quantiles(spark: SparkSession, base_dir: str,
                                   probs=APPROX_PROBS) -> DataFrame:
    """Approximate deciles and quartiles of the promised window (rank error < 1%)."""
    q = approx_quantiles(_cohort(spark, base_dir), "promised_days", probs)
    return q.select(F.col("p").cast("double").alias("p"),
                    F.col("quantile").alias("value")).orderBy("p")


def approx_medians_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median price and freight totals per label, for orders with items."""
    cohort = O.label_cohort(_orders(spark, base_dir)).select("order_id", "is_late")
    roll = read_table(spark, base_dir, ORDER_ITEMS).groupBy("order_id").agg(
        money_sum("price").alias("total_price"), money_sum("freight_value").alias("total_freight"))
    joined = cohort.join(roll, "order_id", "inner")
    return joined.groupBy("is_late").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("total_price", 0.5, 10_000).alias("median_total_price"),
        F.percentile_approx("total_freight", 0.5, 10_000).alias("median_total_freight"),
    ).orderBy("is_late")


def approx_distinct_people_by_state(spark: SparkSession, base_dir: str,
                                    rsd: float = 0.01) -> DataFrame:
    """Customer records (exact) and estimated distinct people per state (HyperLogLog++)."""
    customers = read_table(spark, base_dir, CUSTOMERS)
    return customers.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("customer_unique_id", rsd).alias("people"),
    ).orderBy("customer_state")


# ---------------------------------------------------------------- expected-result SQL for streams

STREAM_ORDER_QUARANTINE_SQL = f"""WITH src AS (SELECT *, row_number() OVER () AS pos FROM shop_orders),
r AS (SELECT order_id, order_status,
  list_sort(list_filter([
    CASE WHEN order_id IS NULL OR customer_id IS NULL OR order_status IS NULL
      OR order_purchase_timestamp IS NULL OR order_estimated_delivery_date IS NULL THEN 'not_null' END,
    CASE WHEN order_status IS NOT NULL AND order_status NOT IN ('delivered', 'invoiced', 'shipped',
      'processing', 'unavailable', 'canceled', 'created', 'approved') THEN 'status' END,
    CASE WHEN (order_purchase_timestamp IS NOT NULL AND ({ts('order_purchase_timestamp')}) IS NULL)
      OR (order_estimated_delivery_date IS NOT NULL AND ({ts('order_estimated_delivery_date')}) IS NULL)
      THEN 'timestamp' END,
    CASE WHEN order_id IS NOT NULL AND pos > min(pos) OVER (PARTITION BY order_id) THEN 'repeated' END
  ], lambda x: x IS NOT NULL)) AS rs
  FROM src)
SELECT order_id, order_status, array_to_string(rs, ',') AS reasons FROM r WHERE len(rs) > 0"""

STREAM_LATE_RATE_BY_MONTH_SQL = LATE_RATE_BY_MONTH_SQL

STREAM_DAILY_DELIVERIES_SQL = f"""WITH {COHORT}
SELECT CAST(order_delivered_customer_date AS DATE) AS delivery_day, count(*) AS delivered,
  CAST(sum(is_late) AS BIGINT) AS late FROM cohort GROUP BY 1 ORDER BY 1"""

STREAM_REVIEW_SCORES_BY_DAY_SQL = f"""WITH r AS (SELECT DISTINCT * FROM order_reviews),
d AS (SELECT CAST({ts('review_creation_date')} AS DATE) AS creation_day, review_score FROM r)
SELECT creation_day, count(*) AS reviews, avg(review_score) AS mean_score,
  count(*) FILTER (WHERE review_score <= 2) AS low_reviews
FROM d WHERE creation_day IS NOT NULL GROUP BY 1 ORDER BY 1"""

STREAM_LATE_RATE_BY_STATE_SQL = LATE_RATE_BY_STATE_SQL

STREAM_ITEM_ROLLUP_UPSERT_SQL = """SELECT order_id, count(*) AS item_count,
  count(DISTINCT seller_id) AS seller_count,
  coalesce(sum(CAST(price AS DECIMAL(18,2))), 0)::DOUBLE AS total_price,
  coalesce(sum(CAST(freight_value AS DECIMAL(18,2))), 0)::DOUBLE AS total_freight
FROM order_items GROUP BY order_id"""


# ---------------------------------------------------------------- diagnostics

# Hours from payment approval to carrier handover, closed on the right:
# (ordinal, label, lower, upper); None means "above the lower bound".
HANDOVER_HOUR_BINS = (
    (1, "<=24h", None, 24.0),
    (2, "24-48h", 24.0, 48.0),
    (3, "48-72h", 48.0, 72.0),
    (4, "72-120h", 72.0, 120.0),
    (5, ">120h", 120.0, None),
)


def late_rate_by_handover_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late rate by hours between approval and carrier handover (a diagnostic of the
    seller side; handover happens after approval, so it is not a model feature)."""
    cohort = O.label_cohort(_orders(spark, base_dir))
    hours = day_fraction_between(O.APPROVED, O.CARRIER) * 24
    binned = cohort.withColumn("h", hours).where(F.col("h").isNotNull())
    ordinal, label = None, None
    for n, name, lo, hi in HANDOVER_HOUR_BINS:
        cond = ((F.col("h") > lo) if lo is not None else F.lit(True)) & \
               ((F.col("h") <= hi) if hi is not None else F.lit(True))
        ordinal = F.when(cond, F.lit(n)) if ordinal is None else ordinal.when(cond, F.lit(n))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    binned = binned.withColumns({"bucket": ordinal, "bucket_label": label})
    return (rate_table(binned, ["bucket", "bucket_label"])
            .select("bucket", "bucket_label", "orders", "late", "late_pct").orderBy("bucket"))


LATE_RATE_BY_HANDOVER_DELAY_SQL = f"""WITH {COHORT},
h AS (SELECT is_late, date_diff('microsecond', order_approved_at,
        order_delivered_carrier_date) / 3600000000.0 AS h FROM cohort),
b AS (SELECT is_late, CAST(CASE WHEN h <= 24 THEN 1 WHEN h <= 48 THEN 2 WHEN h <= 72 THEN 3
        WHEN h <= 120 THEN 4 ELSE 5 END AS INTEGER) AS bucket FROM h WHERE h IS NOT NULL)
SELECT bucket, ['<=24h', '24-48h', '48-72h', '72-120h', '>120h'][bucket] AS bucket_label,
  {_RATE_SQL} FROM b GROUP BY bucket ORDER BY bucket"""


def retention_after_first_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Do people come back after a late first delivery?

    For every person (``customer_unique_id``) with a delivered-cohort order, the first
    such order by purchase time (ties by order id) decides the group, late or on time;
    ``returned`` counts people who placed any order, of any status, purchased strictly
    later.  The first order is found with a partial aggregate per person (no window),
    so a person with very many orders costs one row per task before the shuffle.
    """
    customers = read_table(spark, base_dir, CUSTOMERS).select("customer_id", "customer_unique_id")
    cohort = (O.label_cohort(_orders(spark, base_dir)).where(F.col(O.PURCHASED).isNotNull())
              .join(customers, "customer_id", "inner"))
    first = cohort.groupBy("customer_unique_id").agg(
        F.min(F.struct(F.col(O.PURCHASED).alias("t"), F.col("order_id").alias("o"),
                       F.col("is_late").alias("late"))).alias("f"))
    orders = (O.typed_orders(_orders(spark, base_dir)).select("customer_id", O.PURCHASED)
              .join(customers, "customer_id", "inner"))
    later = (orders.join(first, "customer_unique_id", "inner")
             .where(F.col(O.PURCHASED) > F.col("f.t"))
             .select("customer_unique_id").distinct().withColumn("returned", F.lit(1)))
    people = first.join(later, "customer_unique_id", "left").select(
        outcome_label(F.col("f.late")).alias("first_outcome"),
        F.coalesce(F.col("returned"), F.lit(0)).alias("returned"))
    return (rate_table(people, "first_outcome", label="returned", size="people",
                       hits="returned", pct="return_pct").orderBy("first_outcome"))


RETENTION_AFTER_FIRST_DELIVERY_SQL = f"""WITH {COHORT},
c AS (SELECT customer_id, customer_unique_id FROM customers),
f AS (SELECT customer_unique_id, arg_min(is_late, (order_purchase_timestamp, order_id)) AS late,
        min(order_purchase_timestamp) AS t
      FROM cohort JOIN c USING (customer_id) WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1),
o AS (SELECT customer_unique_id, order_purchase_timestamp FROM typed JOIN c USING (customer_id)),
r AS (SELECT DISTINCT f.customer_unique_id FROM f JOIN o USING (customer_unique_id)
      WHERE o.order_purchase_timestamp > f.t),
p AS (SELECT CASE f.late WHEN 0 THEN 'on_time' WHEN 1 THEN 'late' END AS first_outcome,
        CASE WHEN r.customer_unique_id IS NULL THEN 0 ELSE 1 END AS returned
      FROM f LEFT JOIN r USING (customer_unique_id))
SELECT first_outcome, count(*) AS people, CAST(sum(returned) AS BIGINT) AS returned,
  {pct('sum(returned)', 'count(*)')} AS return_pct
FROM p GROUP BY 1 ORDER BY 1"""
