"""Streaming jobs over the order tables.

Each ``start_*`` function takes a streaming DataFrame and output/checkpoint folders
and returns the running :class:`StreamingQuery`.  Offsets and aggregation state are
kept in the checkpoint folder, so a stopped query resumes where it left off; sinks
are written per micro-batch with ``foreachBatch`` in an idempotent way (a replayed
batch rewrites its own output), which makes every result exactly-once.

Running aggregates use complete output mode without a watermark: their state is one
row per month, day or state, so late rows weeks behind their neighbours are still
counted in their own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.numbers import round_half_even
from parcelscope.functions.times import parse_time
from parcelscope.operators import orders as O
from parcelscope.settings import remove_dir, written_dirs
from parcelscope.sources.tables import MissingInputError
from parcelscope.streaming import logtables as T
from parcelscope.streaming.sources import read_or_none

REQUIRED_ORDER_COLUMNS = ("order_id", "customer_id", "order_status",
                          O.PURCHASED, O.ESTIMATED)


def _start(stream_writer, checkpoint: str, trigger: dict | None):
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


# ---------------------------------------------------------------- order quarantine

def order_rule_reasons(df: DataFrame) -> DataFrame:
    """Stateless row rules: ``_static`` = names of broken rules among not_null,
    status and timestamp."""
    not_null = F.lit(False)
    for c in REQUIRED_ORDER_COLUMNS:
        not_null = not_null | F.col(c).isNull()
    status_bad = F.col("order_status").isNotNull() & ~F.col("order_status").isin(
        list(O.ORDER_STATUSES))
    ts_bad = ((F.col(O.PURCHASED).isNotNull() & parse_time(O.PURCHASED).isNull())
              | (F.col(O.ESTIMATED).isNotNull() & parse_time(O.ESTIMATED).isNull()))
    return df.withColumn("_static", F.array_compact(F.array(
        F.when(not_null, F.lit("not_null")), F.when(status_bad, F.lit("status")),
        F.when(ts_bad, F.lit("timestamp")))))


def with_ids_seen(orders_stream: DataFrame) -> DataFrame:
    """The stream's rows, and for each order id in a micro-batch one more row with ``_seen``:
    how many rows of the whole stream had it so far.

    The count is kept in Spark's state store, some bytes for each id, so a micro-batch only
    touches the state of its own ids.
    """
    seen = orders_stream.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count("*").alias("_seen"))
    return orders_stream.select(*O.ORDER_COLUMNS, "_position").unionByName(seen, allowMissingColumns=True)


def quarantine_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Split one micro-batch of :func:`with_ids_seen` into clean rows and quarantined rows with reasons.

    ``repeated`` marks a row whose order id appeared earlier in the stream: in an
    earlier batch (the stream has seen it more often than this batch holds it) or earlier
    in this batch (file time, path and row index order).  Per-id minima are partial
    aggregates, so a hot id is cheap.  Both outcomes are written in one job: the
    clean table is ``out_dir/outcome=clean`` and the quarantine table
    ``out_dir/outcome=quarantine``, each partitioned by ``batch_id``.
    """
    batch = batch.persist()  # read twice, and the state is to be updated once
    try:
        ids = (batch.where(F.col("order_id").isNotNull()).groupBy("order_id")
               .agg(F.min("_position").alias("_first"), F.count("_position").alias("_here"), F.max("_seen").alias("_ever")))
        firsts = ids.select("order_id", F.when(F.col("_ever") == F.col("_here"), F.col("_first")).alias("_first"))
        rows = order_rule_reasons(batch.where(F.col("_position").isNotNull())).join(firsts, "order_id", "left")
        repeated = F.col("order_id").isNotNull() & ~F.col("_position").eqNullSafe(F.col("_first"))
        reasons = F.array_join(F.array_sort(F.array_compact(F.concat(
            F.col("_static"), F.array(F.when(repeated, F.lit("repeated")))))), ",")
        out = rows.select(*O.ORDER_COLUMNS, reasons.alias("reasons")).withColumn(
            "outcome", F.when(F.col("reasons") == "", F.lit("clean")).otherwise(F.lit("quarantine")))
        (out.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("outcome", "batch_id")
         .parquet(out_dir))
    finally:
        batch.unpersist()


def clean_orders(spark, out_dir: str) -> DataFrame | None:
    """The clean table: rows that passed every rule, as they arrived."""
    rows = read_or_none(spark, f"{out_dir}/outcome=clean")
    return None if rows is None else rows.select(*O.ORDER_COLUMNS)


def quarantined_orders(spark, out_dir: str) -> DataFrame | None:
    """The quarantine table: rows that broke a rule, with ``reasons``."""
    rows = read_or_none(spark, f"{out_dir}/outcome=quarantine")
    return None if rows is None else rows.select(*O.ORDER_COLUMNS, "reasons")


def start_order_quarantine(orders_stream: DataFrame, out_dir: str, checkpoint: str,
                           trigger: dict | None = None):
    """Validate streamed orders; append clean rows and failing rows with their reasons
    under ``out_dir`` (read them with :func:`clean_orders` and
    :func:`quarantined_orders`)."""
    writer = with_ids_seen(orders_stream).writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: quarantine_batch(df, batch_id, out_dir))
    return _start(writer, checkpoint, trigger)


# ---------------------------------------------------------------- running aggregates

def _versioned_sink(path: str):
    """Write each batch's whole result as a version of its own. Once a newer one is complete,
    those before it that this run wrote are removed, but for the last, which may be in use."""
    written: list[str] = []

    def sink(df: DataFrame, batch_id: int) -> None:
        version = f"{path}/version={batch_id}"
        df.write.mode("overwrite").parquet(version)
        if version not in written:
            written.append(version)
        while len(written) > 2:
            remove_dir(df.sparkSession, written.pop(0))
    return sink


def latest_result(spark, path: str) -> DataFrame:
    """The newest complete version of a running aggregate's result."""
    versions = [int(name.removeprefix("version=")) for name in written_dirs(spark, path) if name.startswith("version=")]
    if not versions:
        raise MissingInputError(f"{path} holds no result yet")
    return spark.read.parquet(f"{path}/version={max(versions)}")


def start_complete_aggregate(agg_stream: DataFrame, result_path: str, checkpoint: str,
                             trigger: dict | None = None):
    """Run a streaming aggregate in complete mode; each batch writes a new version of the
    result table (read it with :func:`latest_result`)."""
    writer = agg_stream.writeStream.outputMode("complete").foreachBatch(_versioned_sink(result_path))
    return _start(writer, checkpoint, trigger)


def streamed_cohort(orders_stream: DataFrame) -> DataFrame:
    return O.label_cohort(orders_stream)


def late_rate_by_month_counts(orders_stream: DataFrame) -> DataFrame:
    """Running (purchase month, cohort orders, late orders)."""
    cohort = streamed_cohort(orders_stream)
    return (cohort.withColumn("purchase_month", F.month(O.PURCHASED))
            .where(F.col("purchase_month").isNotNull())
            .groupBy("purchase_month").agg(F.count(F.lit(1)).alias("orders"),
                                           F.sum(F.col("is_late").cast("long")).alias("late")))


def daily_delivery_counts(orders_stream: DataFrame) -> DataFrame:
    """Running cohort deliveries and late deliveries per one-day event-time window."""
    cohort = streamed_cohort(orders_stream)
    return (cohort.groupBy(F.window(O.DELIVERED, "1 day").alias("w"))
            .agg(F.count(F.lit(1)).alias("delivered"),
                 F.sum(F.col("is_late").cast("long")).alias("late"))
            .select(F.to_date(F.col("w.start")).alias("delivery_day"), "delivered", "late"))


REVIEW_COLUMNS = ("review_id", "order_id", "review_score", "review_comment_title",
                  "review_comment_message", "review_creation_date", "review_answer_timestamp")


def review_scores_by_day_counts(reviews_stream: DataFrame) -> DataFrame:
    """Running reviews, score sum and low scores per creation day, re-sent rows dropped.

    De-duplication keeps a digest of each distinct review row ever seen.
    """
    row = F.sha2(F.to_json(F.struct(*REVIEW_COLUMNS)), 256)
    unique = reviews_stream.select("review_score", "review_creation_date", row.alias("row")).dropDuplicates(["row"])
    days = unique.withColumn("creation_day", F.to_date(parse_time("review_creation_date")))
    return (days.where(F.col("creation_day").isNotNull()).groupBy("creation_day")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.sum("review_score").alias("score_sum"),
                 F.count(F.lit(1)).alias("_n"),
                 F.sum(F.when(F.col("review_score") <= 2, 1).otherwise(0)).alias("low_reviews")))


def late_rate_by_state_counts(orders_stream: DataFrame, customers: DataFrame) -> DataFrame:
    """Running cohort and late orders per customer state (stream-static join)."""
    cohort = streamed_cohort(orders_stream).select("customer_id", "is_late")
    states = customers.select("customer_id", "customer_state")
    return (cohort.join(states, "customer_id", "inner")
            .where(F.col("customer_state").isNotNull())
            .groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"),
                                           F.sum(F.col("is_late").cast("long")).alias("late")))


def with_late_pct(df: DataFrame) -> DataFrame:
    return df.withColumn("late", F.col("late").cast("bigint")).withColumn(
        "late_pct", round_half_even(F.col("late") * F.lit(100.0) / F.col("orders")))


# ---------------------------------------------------------------- item rollup upsert

PAIR_COLUMNS = ("order_id", "seller_id", "item_count", "price_total", "freight_total")
ROLLUP_COLUMNS = ("order_id", "item_count", "seller_count", "total_price", "total_freight")
COMPACT_EVERY = 20


def _pairs_upto(spark, target_dir: str, upto: int, keys: DataFrame | None = None,
                ) -> DataFrame | None:
    """Exact (order, seller) partials over every batch up to ``upto`` (optionally only
    for the orders in ``keys``)."""
    rows = T.rows_upto(spark, f"{target_dir}/pairs", upto, PAIR_COLUMNS)
    if rows is None:
        return None
    if keys is not None:
        rows = rows.join(keys, "order_id", "left_semi")
    return rows.groupBy("order_id", "seller_id").agg(
        F.sum("item_count").alias("item_count"), F.sum("price_total").alias("price_total"),
        F.sum("freight_total").alias("freight_total"))


def _rollup_of(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("order_id").agg(
        F.sum("item_count").cast("bigint").alias("item_count"),
        F.count("seller_id").alias("seller_count"),
        F.coalesce(F.sum("price_total"), F.lit(0)).cast("double").alias("total_price"),
        F.coalesce(F.sum("freight_total"), F.lit(0)).cast("double").alias("total_freight"))


def rollup_upto(spark, target_dir: str, upto: int | None = None) -> DataFrame | None:
    """The rollup after batch ``upto`` (default: the last batch): the newest row of
    each order from the latest rollup snapshot and the rollup log after it."""
    folder = f"{target_dir}/rollup"
    if upto is None:
        upto = T.last_batch(spark, folder)
        if upto is None:
            return None
    rows = T.rows_upto(spark, folder, upto, ROLLUP_COLUMNS)
    return None if rows is None else T.newest_per_key(rows, "order_id", ROLLUP_COLUMNS)


def item_upsert_batch(batch: DataFrame, batch_id: int, target_dir: str,
                      compact_every: int = COMPACT_EVERY) -> None:
    """Merge one batch of item rows into the per-order rollup by ``order_id``.

    The batch's exact (order, seller) partials (item count, price and freight in
    cents) are appended to a log; only the orders the batch touches get new rollup
    rows, computed from all their partials so distinct sellers stay exact.  Every
    ``compact_every`` batches the partials and the rollup are compacted into
    snapshots, so reads start from the last snapshot.  Each write replaces only this
    batch's partition, so a replayed batch changes nothing.
    """
    spark = batch.sparkSession
    partial = batch.groupBy("order_id", "seller_id").agg(
        F.count("order_item_id").alias("item_count"),
        F.sum(F.col("price").cast("decimal(18,2)")).alias("price_total"),
        F.sum(F.col("freight_value").cast("decimal(18,2)")).alias("freight_total"))
    T.append(partial, f"{target_dir}/pairs", batch_id)
    touched = partial.select("order_id").distinct()
    T.append(_rollup_of(_pairs_upto(spark, target_dir, batch_id, touched)),
             f"{target_dir}/rollup", batch_id)
    if compact_every and batch_id % compact_every == compact_every - 1:
        T.snapshot(_pairs_upto(spark, target_dir, batch_id), f"{target_dir}/pairs", batch_id)
        T.snapshot(rollup_upto(spark, target_dir, batch_id), f"{target_dir}/rollup", batch_id)


def start_item_rollup_upsert(items_stream: DataFrame, target_dir: str, checkpoint: str,
                             trigger: dict | None = None, compact_every: int = COMPACT_EVERY):
    writer = items_stream.writeStream.foreachBatch(
        lambda df, batch_id: item_upsert_batch(df, batch_id, target_dir, compact_every))
    return _start(writer, checkpoint, trigger)


def current_rollup(spark, target_dir: str) -> DataFrame | None:
    return rollup_upto(spark, target_dir)


# ---------------------------------------------------------------- all-orders dataset upsert

def _as_events(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """One stream of the three inputs: ``kind`` plus each source's row as a struct."""
    order_row = F.struct(*[F.col(c) for c in O.ORDER_COLUMNS])
    item_row = F.struct("order_id", "order_item_id", "product_id", "seller_id",
                        "shipping_limit_date", "price", "freight_value")
    cust_row = F.struct("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                        "customer_city", "customer_state")
    null = F.lit(None)
    o_type = orders.select(order_row).schema[0].dataType
    i_type = items.select(item_row).schema[0].dataType
    c_type = customers.select(cust_row).schema[0].dataType
    o = orders.select(F.lit("order").alias("kind"), order_row.alias("o"),
                      null.cast(i_type).alias("i"), null.cast(c_type).alias("c"))
    i = items.select(F.lit("item").alias("kind"), null.cast(o_type).alias("o"),
                     item_row.alias("i"), null.cast(c_type).alias("c"))
    c = customers.select(F.lit("customer").alias("kind"), null.cast(o_type).alias("o"),
                         null.cast(i_type).alias("i"), cust_row.alias("c"))
    return o.unionByName(i).unionByName(c)


def dataset_upsert_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Apply one micro-batch of order, item and customer rows to the dataset."""
    from parcelscope.plans.upsert import apply_batch

    spark = batch.sparkSession
    batch = batch.persist()
    try:
        apply_batch(spark, state_dir, batch_id,
                    batch.where(F.col("kind") == "order").select("o.*"),
                    batch.where(F.col("kind") == "item").select("i.*"),
                    batch.where(F.col("kind") == "customer").select("c.*"))
    finally:
        batch.unpersist()


def start_order_dataset_upsert(orders: DataFrame, items: DataFrame, customers: DataFrame,
                               state_dir: str, checkpoint: str, trigger: dict | None = None):
    """Keep the all-orders dataset current from three file streams.

    Each micro-batch (new files of any of the three tables) is applied by the
    ledgered batch upsert: the batch id is the stream's, so a micro-batch replayed
    after a failure is recognised and skipped.
    """
    events = _as_events(orders, items, customers)
    writer = events.writeStream.foreachBatch(
        lambda df, batch_id: dataset_upsert_batch(df, batch_id, state_dir))
    return _start(writer, checkpoint, trigger)
