"""What makes deliveries late, and which orders to act on: jobs on the risk at payment approval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions.labels import promised_days_bin
from parcelscope.functions.times import parse_time
from parcelscope.operators import orders as O
from parcelscope.operators.associations import column_associations
from parcelscope.operators.frames import group_rank, small, stored
from parcelscope.operators.odds import odds_ratios
from parcelscope.plans.datasets import analysis_base_frame
from parcelscope.plans.model import late_delivery_model_training
from parcelscope.sources.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, read_table

RISK_NUMBERS = ["item_count", "seller_count", "total_price", "total_freight"]
RISK_CATEGORIES = ["customer_state", "purchase_month", "promised_window"]
PENALTY = 0.0005
MISSING = "none"

# What an order's delay costs, what preventing it costs, and the share of a day's orders that
# can be acted on.
LATE_COST = 10.0
ACTION_COST = 1.0
DAILY_SHARE = 0.1


def risk_factor_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered orders with the factors known at approval, none null, and ``is_late``."""
    _, base = analysis_base_frame(*[read_table(spark, base_dir, name) for name in (ORDERS, ORDER_ITEMS, CUSTOMERS)],
                                  check=False)
    days = F.col("promised_days")
    return base.select(
        "is_late", *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in RISK_NUMBERS],
        *[F.coalesce(F.col(c).cast("string"), F.lit(MISSING)).alias(c) for c in RISK_CATEGORIES[:2]],
        F.when(days <= 0, "<=0").otherwise(promised_days_bin(days)[1]).alias("promised_window"))


def late_risk_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each factor known at approval changes the odds of a late delivery, with all the
    others held equal: per standard deviation of a number, per value of a category."""
    return odds_ratios(stored(risk_factor_rows(spark, base_dir), "risk_factors"), "is_late",
                       RISK_NUMBERS, RISK_CATEGORIES, PENALTY)


def feature_associations(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly the facts known at approval go with late deliveries and with each other."""
    _, base = analysis_base_frame(*[read_table(spark, base_dir, name) for name in (ORDERS, ORDER_ITEMS, CUSTOMERS)],
                                  check=False)
    return column_associations(base, [*RISK_NUMBERS, "promised_days"],
                               ["is_late", "customer_state", "purchase_month", "purchase_weekday", "purchase_hour"])


def chosen_orders(risks: DataFrame, late_cost: float = LATE_COST, action_cost: float = ACTION_COST,
                  daily_share: float = DAILY_SHARE) -> DataFrame:
    """Add ``expected_gain`` and ``selected`` to ``risks (order_id, approval_date, late_probability, ...)``.

    Acting on an order gains what its delay would probably cost, less the cost of acting. Each
    day the orders of highest gain are selected, as long as there is a gain and within
    ``daily_share`` of the day's orders, rounded up; ties go to the smaller order_id.
    """
    risks = stored(risks.withColumn("expected_gain", F.col("late_probability") * late_cost - action_cost), "risks")
    capacity = small(stored(risks.groupBy("approval_date").agg(F.ceil(F.count("*") * F.lit(str(daily_share)).cast("decimal(10,6)"))
                                                               .alias("capacity")), "capacity"))
    worth = group_rank(risks.where("expected_gain > 0").select("order_id", "approval_date", "expected_gain"),
                       "approval_date", [F.desc("expected_gain"), F.asc("order_id")], "place")
    taken = worth.join(capacity, "approval_date").where("place <= capacity").select("order_id", F.lit(True).alias("selected"))
    return risks.join(taken, "order_id", "left").fillna(False, "selected")


def late_intervention_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of the held-out orders to act on when their payment is approved.

    The late-delivery model learns from earlier orders; see :func:`chosen_orders` for the choice."""
    approved = read_table(spark, base_dir, ORDERS).select(
        "order_id", F.to_date(parse_time(O.APPROVED)).alias("approval_date"))
    risks = late_delivery_model_training(spark, base_dir).join(approved, "order_id")
    return chosen_orders(risks).select("order_id", "approval_date", "is_late", "late_probability", "expected_gain", "selected")
