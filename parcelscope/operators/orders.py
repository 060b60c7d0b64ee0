"""Order-level operators: typed layer, delivered cohort, late labels and time features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.labels import promised_days_bin
from parcelscope.functions.times import (
    day_fraction_between, parse_time, purchase_hour, purchase_month, purchase_weekday)

PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
CARRIER = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"

ORDER_TIME_COLUMNS = (PURCHASED, APPROVED, CARRIER, DELIVERED, ESTIMATED)
ORDER_COLUMNS = ("order_id", "customer_id", "order_status", *ORDER_TIME_COLUMNS)

ORDER_STATUSES = (
    "delivered", "invoiced", "shipped", "processing", "unavailable", "canceled", "created",
    "approved",
)
DELIVERED_STATUS = "delivered"

# Facts known when payment is approved; carrier and delivery times, status and reviews
# happen later and must never feed a model that predicts lateness at approval.
APPROVAL_TIME_FEATURES = (
    PURCHASED, APPROVED, ESTIMATED, "promised_days", "item_count", "seller_count",
    "total_price", "total_freight", "customer_city", "customer_state",
)


def typed_orders(raw: DataFrame) -> DataFrame:
    """The eight order columns with the five time columns parsed to ``TIMESTAMP_NTZ``."""
    return raw.select(
        "order_id", "customer_id", "order_status",
        *[parse_time(c).alias(c) for c in ORDER_TIME_COLUMNS])


def delivered_cohort(raw: DataFrame) -> DataFrame:
    """Orders usable as late-delivery history, times parsed.

    Status must be exactly ``delivered`` (case-sensitive) and the parsed delivery,
    estimate and approval times present.  The status and raw not-null tests are
    stated on the stored columns as well so that they reach the Parquet scan.
    """
    pre = raw.where(
        (F.col("order_status") == DELIVERED_STATUS)
        & F.col(DELIVERED).isNotNull() & F.col(ESTIMATED).isNotNull()
        & F.col(APPROVED).isNotNull())
    return typed_orders(pre).where(
        F.col(DELIVERED).isNotNull() & F.col(ESTIMATED).isNotNull()
        & F.col(APPROVED).isNotNull())


def late_flag(delivered: str = DELIVERED, estimated: str = ESTIMATED):
    """1 when delivery is strictly after the estimate (full timestamps), else 0; null if unknown."""
    return (F.col(delivered) > F.col(estimated)).cast("tinyint")


def with_late_label(cohort: DataFrame, name: str = "is_late") -> DataFrame:
    return cohort.withColumn(name, late_flag())


def label_cohort(raw: DataFrame) -> DataFrame:
    """Delivered cohort with its ``is_late`` label."""
    return with_late_label(delivered_cohort(raw))


def target_all(typed: DataFrame, name: str = "target") -> DataFrame:
    """Label every order: 1 when delivered strictly after the estimate, otherwise 0.

    Undelivered orders and missing or unparseable times get 0, never null.
    """
    return typed.withColumn(
        name, F.coalesce(F.col(DELIVERED) > F.col(ESTIMATED), F.lit(False)).cast("tinyint"))


def promised_days():
    """Days from approval to the promised date; fractional, possibly negative."""
    return day_fraction_between(APPROVED, ESTIMATED)


def with_time_features(typed: DataFrame) -> DataFrame:
    """Append promised window and purchase month, weekday (Monday 0) and hour."""
    return typed.withColumns({
        "promised_days": promised_days(),
        "purchase_month": purchase_month(PURCHASED),
        "purchase_weekday": purchase_weekday(PURCHASED),
        "purchase_hour": purchase_hour(PURCHASED),
    })


def with_promised_bucket(df: DataFrame, days: str = "promised_days") -> DataFrame:
    """Keep rows with a positive window and add its right-closed bin."""
    ordinal, label = promised_days_bin(F.col(days))
    return (df.where(F.col(days) > 0)
            .withColumns({"bucket": ordinal, "bucket_label": label}))
