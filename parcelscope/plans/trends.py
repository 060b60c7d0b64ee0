"""Delivery times and late rates over time and place: jobs that separate real differences from chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions.numbers import round_half_even
from parcelscope.functions.times import day_fraction_between
from parcelscope.operators import orders as O
from parcelscope.operators.segments import best_segments
from parcelscope.operators.shrinkage import shrunk_rates
from parcelscope.operators.survival import arrival_curve
from parcelscope.plans.sqlparts import TYPED_ORDERS
from parcelscope.sources.tables import CUSTOMERS, ORDERS, read_table

OPEN_STATUSES = ("created", "approved", "invoiced", "processing", "shipped")


def delivery_time_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer state, how likely an order has arrived by each day after its approval.

    Orders still under way count for as long as they have been waiting at the latest event of
    the table, so slow deliveries aren't overlooked just because they haven't ended yet."""
    orders = O.typed_orders(read_table(spark, base_dir, ORDERS))
    events = [O.PURCHASED, O.APPROVED, O.CARRIER, O.DELIVERED]
    latest = orders.agg(F.max(F.greatest(*events)).cast("string")).first()[0]
    arrived = (F.col("order_status") == O.DELIVERED_STATUS) & (F.col(O.DELIVERED) >= F.col(O.APPROVED))
    waiting = F.col("order_status").isin(*OPEN_STATUSES) & F.col(O.APPROVED).isNotNull() & F.col(O.DELIVERED).isNull()
    end = F.coalesce(F.col(O.DELIVERED), F.lit(latest).cast("timestamp_ntz"))
    cases = orders.where(arrived | waiting).select(
        "customer_id", F.floor(day_fraction_between(F.col(O.APPROVED), end)).alias("day"),
        F.col(O.DELIVERED).isNotNull().alias("arrived"))
    states = read_table(spark, base_dir, CUSTOMERS).select("customer_id", "customer_state")
    return arrival_curve(cases.join(states, "customer_id"), "customer_state", "day", "arrived").withColumn(
        "arrived_pct", F.col("share") * 100).drop("share")


DELIVERY_TIME_CURVES_SQL = f"""WITH {TYPED_ORDERS},
latest AS (SELECT max(greatest(order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
  order_delivered_customer_date)) AS t FROM typed),
cases AS (SELECT customer_state, order_delivered_customer_date IS NOT NULL AS arrived,
    date_diff('microsecond', order_approved_at, coalesce(order_delivered_customer_date, t)) // 86400000000 AS day
  FROM typed JOIN customers USING (customer_id), latest
  WHERE (order_status = 'delivered' AND order_delivered_customer_date >= order_approved_at)
    OR (order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped')
      AND order_approved_at IS NOT NULL AND order_delivered_customer_date IS NULL)),
days AS (SELECT customer_state, day, count(*) FILTER (arrived) AS arrived, count(*) AS n FROM cases GROUP BY ALL),
risks AS (SELECT *, sum(n) OVER (PARTITION BY customer_state ORDER BY day DESC) AS at_risk FROM days)
SELECT customer_state, day, CAST(at_risk AS BIGINT) AS at_risk, arrived,
  100 * (1 - product(1 - arrived / at_risk) OVER (PARTITION BY customer_state ORDER BY day)) AS arrived_pct
FROM risks WHERE arrived > 0"""


def late_rate_change_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each state's late-delivery rate shifted, and its level between the shifts.

    Weekly counts are cut into segments (see :func:`best_segments`); noisy weeks make none."""
    cohort = O.label_cohort(read_table(spark, base_dir, ORDERS)).where(F.col(O.PURCHASED).isNotNull())
    states = read_table(spark, base_dir, CUSTOMERS).select("customer_id", "customer_state")
    weeks = (cohort.join(states, "customer_id")
             .groupBy("customer_state", F.to_date(F.trunc(F.to_date(O.PURCHASED), "week")).alias("week"))
             .agg(F.count("*").alias("orders"), F.sum("is_late").alias("late")))
    found = best_segments(weeks, "customer_state", "week", "orders", "late")
    return found.select("customer_state", F.col("first").alias("first_week"), F.col("last").alias("last_week"), "orders", "late",
                        round_half_even(F.col("late") * 100.0 / F.col("orders")).alias("late_pct"))


def late_risk_by_zip_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late-delivery risk of every zip prefix with its 95 % range.

    Prefixes with few orders are drawn towards the overall rate rather than left out."""
    cohort = O.label_cohort(read_table(spark, base_dir, ORDERS)).select("customer_id", "is_late")
    places = read_table(spark, base_dir, CUSTOMERS).select("customer_id", "customer_zip_code_prefix")
    counts = cohort.join(places, "customer_id").groupBy("customer_zip_code_prefix").agg(
        F.count("*").alias("orders"), F.sum("is_late").alias("late"))
    rates = shrunk_rates(counts, "customer_zip_code_prefix", "orders", "late")
    return rates.select("customer_zip_code_prefix", "orders", "late",
                        *[(F.col(x) * 100).alias(name) for x, name in (("rate", "late_pct"), ("low", "low_pct"), ("high", "high_pct"))])
