"""Per-order rollups of the item table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.numbers import money_sum


def _zero_if_null(c):
    return F.coalesce(c, F.lit(0.0))


def item_totals(items: DataFrame) -> DataFrame:
    """Per order: value, freight and item totals; a sum over only nulls is 0.0.

    Money is summed in cents (decimal) so the totals do not depend on partitioning.
    """
    return items.groupBy("order_id").agg(
        _zero_if_null(money_sum("price")).alias("total_order_value"),
        _zero_if_null(money_sum("freight_value")).alias("total_freight_value"),
        F.count("order_item_id").alias("total_items"))


def item_rollup_sellers(items: DataFrame) -> DataFrame:
    """Per order: item count, exact distinct sellers, price and freight totals.

    ``count_distinct`` is planned as a two-level aggregation (order, seller) then
    order, each with a partial map-side step, so neither a large order nor a seller
    that sits on a tenth of all items concentrates in one task.
    """
    return items.groupBy("order_id").agg(
        F.count("order_item_id").alias("item_count"),
        F.count_distinct("seller_id").alias("seller_count"),
        _zero_if_null(money_sum("price")).alias("total_price"),
        _zero_if_null(money_sum("freight_value")).alias("total_freight"))


def item_rollup(items: DataFrame) -> DataFrame:
    """Per order: item count, price total and freight total (no seller count)."""
    return items.groupBy("order_id").agg(
        F.count("order_item_id").alias("item_count"),
        _zero_if_null(money_sum("price")).alias("total_price"),
        _zero_if_null(money_sum("freight_value")).alias("total_freight_value"))
