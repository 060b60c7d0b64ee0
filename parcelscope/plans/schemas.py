"""Schemas of datasets this library writes, used to read them back with their types."""

from pyspark.sql.types import (
    ByteType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType)

_ORDER_FIELDS = [
    StructField("order_id", StringType()), StructField("customer_id", StringType()),
    StructField("order_status", StringType()),
    StructField("order_purchase_timestamp", TimestampNTZType()),
    StructField("order_approved_at", TimestampNTZType()),
    StructField("order_delivered_carrier_date", TimestampNTZType()),
    StructField("order_delivered_customer_date", TimestampNTZType()),
    StructField("order_estimated_delivery_date", TimestampNTZType()),
]

ORDER_DATASET_SCHEMA = StructType(_ORDER_FIELDS + [
    StructField("target", ByteType()), StructField("item_count", LongType()),
    StructField("total_price", DoubleType()), StructField("total_freight_value", DoubleType()),
    StructField("customer_city", StringType()), StructField("customer_state", StringType()),
    StructField("promised_days", DoubleType()), StructField("purchase_month", IntegerType()),
    StructField("purchase_weekday", IntegerType()), StructField("purchase_hour", IntegerType()),
])
