"""Late-delivery model: train on delivered history, score held-out and open orders.

Only facts known when payment is approved are used as features (purchase and
approval times, the promised date and window, the item rollup and the customer's
location); carrier and delivery times, status and reviews come later and are
excluded.  Training and scoring are Spark ML pipelines, so both scale out with the
data.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions.times import day_fraction_between
from parcelscope.operators import orders as O
from parcelscope.operators.frames import global_rank, stored
from parcelscope.operators.rollups import item_rollup_sellers
from parcelscope.settings import job_dir
from parcelscope.sources.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, read_table

# First purchase time of the hold-out period (zone-less, like the order times).
HOLDOUT_FROM = "2018-05-01 00:00:00"

# Each model feature and the order facts it is computed from; every source must be
# known at payment approval (see ``orders.APPROVAL_TIME_FEATURES``).
FEATURE_SOURCES = {
    "promised_days": (O.APPROVED, O.ESTIMATED),
    "approval_hours": (O.PURCHASED, O.APPROVED),
    "promised_from_purchase_days": (O.PURCHASED, O.ESTIMATED),
    "purchase_month": (O.PURCHASED,),
    "purchase_weekday": (O.PURCHASED,),
    "purchase_hour": (O.PURCHASED,),
    "estimate_weekday": (O.ESTIMATED,),
    "item_count": ("item_count",),
    "seller_count": ("seller_count",),
    "total_price": ("total_price",),
    "total_freight": ("total_freight",),
    "customer_state": ("customer_state",),
}
CATEGORICAL_FEATURES = ("customer_state",)
NUMERIC_FEATURES = tuple(f for f in FEATURE_SOURCES if f not in CATEGORICAL_FEATURES)


def approval_features(orders_typed: DataFrame, items: DataFrame, customers: DataFrame,
                      ) -> DataFrame:
    """Per order: the approval-time feature columns plus ``order_id`` and the raw times."""
    rollup = item_rollup_sellers(items)
    cust = customers.select("customer_id", "customer_city", "customer_state")
    df = (orders_typed.join(rollup, "order_id", "left").join(cust, "customer_id", "left"))
    df = O.with_time_features(df).withColumns({
        "approval_hours": day_fraction_between(O.PURCHASED, O.APPROVED) * 24,
        "promised_from_purchase_days": day_fraction_between(O.PURCHASED, O.ESTIMATED),
        "estimate_weekday": F.weekday(O.ESTIMATED),
    })
    fills = {c: 0 for c in ("item_count", "seller_count", "total_price", "total_freight")}
    df = df.fillna(fills).fillna({"customer_state": "unknown"})
    return df.select("order_id", O.PURCHASED, *[F.col(c).cast("double").alias(c)
                                                 for c in NUMERIC_FEATURES],
                     *CATEGORICAL_FEATURES, *[c for c in df.columns if c == "is_late"])


def _pipeline(seed: int = 7) -> Pipeline:
    indexer = StringIndexer(inputCols=list(CATEGORICAL_FEATURES),
                            outputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES],
                            handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[*NUMERIC_FEATURES, *[f"{c}_vec" for c in CATEGORICAL_FEATURES]],
        outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=4,
                        stepSize=0.1, seed=seed)
    return Pipeline(stages=[indexer, encoder, assembler, gbt])


def _labelled(spark, base_dir) -> DataFrame:
    """Features and label of each delivered order, written once.

    Training runs nearly two hundred stages over these rows. From files, each stage has as many
    tasks as the rows need; on top of the joins it would have one per shuffle partition, and each
    would report the metrics of all the joins to the driver."""
    cohort = O.label_cohort(read_table(spark, base_dir, ORDERS))
    feats = approval_features(cohort, read_table(spark, base_dir, ORDER_ITEMS),
                              read_table(spark, base_dir, CUSTOMERS))
    return stored(feats.withColumn("label", F.col("is_late").cast("double")), "late_features")


def train_late_model(train: DataFrame, model_path: str) -> PipelineModel:
    model = _pipeline().fit(train)
    model.write().overwrite().save(model_path)
    return model


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``late_probability`` (probability of the late class)."""
    return model.transform(df).withColumn(
        "late_probability", vector_to_array("probability").getItem(1))


def late_delivery_model_training(spark: SparkSession, base_dir: str,
                                 model_dir: str | None = None) -> DataFrame:
    """Train on cohort orders bought before the hold-out date; save the model, the
    scored hold-out orders and their ROC AUC (``report``); return the saved scores."""
    model_dir = (model_dir or job_dir(spark, "late_model")).rstrip("/")
    data = _labelled(spark, base_dir)
    cut = F.lit(HOLDOUT_FROM).cast("timestamp_ntz")
    train = data.where(F.col(O.PURCHASED) < cut)
    held = data.where(F.col(O.PURCHASED) >= cut)
    model = train_late_model(train, f"{model_dir}/model")
    scored = score(model, held).select(
        "order_id", F.col("is_late").cast("tinyint").alias("is_late"), "late_probability",
        "rawPrediction", "label")
    scored.write.mode("overwrite").parquet(f"{model_dir}/heldout_scores")
    saved = spark.read.parquet(f"{model_dir}/heldout_scores")
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(saved)
    report = {"heldout_auc": auc, "holdout_from": HOLDOUT_FROM}
    spark.createDataFrame([(json.dumps(report),)], "report string").coalesce(1).write.mode(
        "overwrite").text(f"{model_dir}/report")
    return saved.select("order_id", "is_late", "late_probability")


def late_risk_scoring(spark: SparkSession, base_dir: str, model_dir: str | None = None,
                      ) -> DataFrame:
    """Score approved orders not yet delivered, highest risk first.

    The model is trained on the whole delivered history (saved under ``model_dir``)
    and applied to orders that are approved, not canceled or unavailable, and have no
    delivery time; ``risk_rank`` 1 is the riskiest.
    """
    model_dir = (model_dir or job_dir(spark, "risk_model")).rstrip("/")
    model = train_late_model(_labelled(spark, base_dir), f"{model_dir}/model")
    typed = O.typed_orders(read_table(spark, base_dir, ORDERS))
    open_orders = typed.where(
        F.col(O.APPROVED).isNotNull() & F.col(O.DELIVERED).isNull()
        & ~F.col("order_status").isin("canceled", "unavailable", "delivered"))
    feats = approval_features(open_orders, read_table(spark, base_dir, ORDER_ITEMS),
                              read_table(spark, base_dir, CUSTOMERS))
    scored = score(model, feats).select(
        "order_id", "customer_state", "promised_days", "late_probability")
    ranked = global_rank(scored, [F.desc("late_probability"), F.asc("order_id")], "risk_rank")
    return ranked.orderBy("risk_rank")
