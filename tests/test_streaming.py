"""Streaming jobs fed file by file: restarts neither lose nor repeat rows."""

import os
import tempfile

from pyspark.sql import functions as F

from parcelscope.operators.rollups import item_rollup_sellers
from parcelscope.plans import streams as S
from parcelscope.sources.tables import read_table
from parcelscope.streaming import jobs as J
from parcelscope.streaming.sources import folder_stream


def _split_to_files(df, folder, parts):
    """Write ``df`` as ``parts`` files, one per call, in row order."""
    rows = df.collect()
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.mode(
                "append").parquet(folder)


def test_quarantine_across_batches_and_restart(spark):
    work = tempfile.mkdtemp()
    src = os.path.join(work, "in")
    rows = [("o1", "c1", "delivered", "2018-01-01 10:00:00", None, None, None, "2018-01-10 00:00:00"),
            ("o2", "c2", "Delivered", "2018-01-01 10:00:00", None, None, None, "2018-01-10 00:00:00"),
            ("o1", "c9", "shipped", "bad", None, None, None, "2018-01-10 00:00:00"),
            ("o3", None, "shipped", "2018-01-01 10:00:00", None, None, None, "2018-01-10 00:00:00"),
            ("o3", "c3", "created", "2018-01-01 10:00:00", None, None, None, "2018-01-10 00:00:00")]
    ddl = ("order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
           "order_approved_at string, order_delivered_carrier_date string, "
           "order_delivered_customer_date string, order_estimated_delivery_date string")
    df = spark.createDataFrame(rows, ddl)
    schema = df.schema
    # First run sees two files.
    spark.createDataFrame(rows[:2], ddl).coalesce(1).write.mode("append").parquet(src)
    spark.createDataFrame(rows[2:3], ddl).coalesce(1).write.mode("append").parquet(src)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    S._run(J.start_order_quarantine(folder_stream(spark, src, schema, 1), out, ckpt))
    # A new file arrives; the restarted query only processes it.
    spark.createDataFrame(rows[3:], ddl).coalesce(1).write.mode("append").parquet(src)
    S._run(J.start_order_quarantine(folder_stream(spark, src, schema, 1), out, ckpt))
    S._run(J.start_order_quarantine(folder_stream(spark, src, schema, 1), out, ckpt))
    q = sorted((r["order_id"], r["reasons"]) for r in J.quarantined_orders(spark, out).collect())
    assert q == [("o1", "repeated,timestamp"), ("o2", "status"), ("o3", "not_null"),
                 ("o3", "repeated")]
    clean = sorted(r["order_id"] for r in J.clean_orders(spark, out).collect())
    assert clean == ["o1"]


def test_quarantine_batch_reads_nothing_that_was_written_before(spark, sf0001):
    work = tempfile.mkdtemp()
    src, out, ckpt = (os.path.join(work, x) for x in ("in", "out", "ckpt"))
    orders = read_table(spark, sf0001, "shop_orders")
    _split_to_files(orders, src, 2)
    S._run(J.start_order_quarantine(folder_stream(spark, src, orders.schema, 1), out, ckpt))
    # With the earlier output out of the way, the state alone tells repeated ids.
    first = J.clean_orders(spark, out).count()
    spark.createDataFrame(orders.limit(5).collect(), orders.schema).coalesce(1).write.mode("append").parquet(src)
    other = os.path.join(work, "other")
    S._run(J.start_order_quarantine(folder_stream(spark, src, orders.schema, 1), other, ckpt))
    assert first > 5 and {r["reasons"] for r in J.quarantined_orders(spark, other).collect()} == {"repeated"}
    assert J.quarantined_orders(spark, other).count() == 5


def test_results_keep_the_last_complete_version(spark):
    path = os.path.join(tempfile.mkdtemp(), "result")
    write = J._versioned_sink(path)
    for batch_id in (0, 1, 1, 2, 3):
        write(spark.range(batch_id), batch_id)
    assert J.latest_result(spark, path).count() == 3
    assert sorted(os.listdir(path)) == ["version=2", "version=3"]
    os.remove(os.path.join(path, "version=3", "_SUCCESS"))  # as if the last write had broken off
    assert J.latest_result(spark, path).count() == 2


def test_item_upsert_equals_batch_rollup_after_restart(spark, sf0001):
    work = tempfile.mkdtemp()
    src = os.path.join(work, "items")
    items = read_table(spark, sf0001, "order_items")
    _split_to_files(items, src, 4)
    target, ckpt = os.path.join(work, "target"), os.path.join(work, "ckpt")
    J.start_item_rollup_upsert(folder_stream(spark, src, items.schema, 1), target, ckpt,
                               trigger={"availableNow": True}, compact_every=2).awaitTermination()
    # Restart on the same checkpoint: nothing new, nothing repeated.
    J.start_item_rollup_upsert(folder_stream(spark, src, items.schema, 1), target, ckpt,
                               trigger={"availableNow": True}, compact_every=2).awaitTermination()
    got = sorted(tuple(r) for r in J.current_rollup(spark, target).select(
        "order_id", "item_count", "seller_count", "total_price", "total_freight").collect())
    want = sorted(tuple(r) for r in item_rollup_sellers(items).collect())
    assert got == want
    # Replaying the last batch (same id, same rows) after a failure changes nothing.
    files = sorted((os.path.getmtime(os.path.join(src, f)), f) for f in os.listdir(src)
                   if f.endswith(".parquet"))
    last = spark.read.parquet(os.path.join(src, files[-1][1]))
    J.item_upsert_batch(last, len(files) - 1, target, compact_every=2)
    again = sorted(tuple(r) for r in J.current_rollup(spark, target).select(
        "order_id", "item_count", "seller_count", "total_price", "total_freight").collect())
    assert again == want


def test_running_month_rates_count_every_file_once(spark, sf0001):
    work = tempfile.mkdtemp()
    src = os.path.join(work, "orders")
    orders = read_table(spark, sf0001, "shop_orders")
    _split_to_files(orders, src, 3)
    result, ckpt = os.path.join(work, "result"), os.path.join(work, "ckpt")
    for _ in range(2):
        agg = J.late_rate_by_month_counts(folder_stream(spark, src, orders.schema, 1))
        S._run(J.start_complete_aggregate(agg, result, ckpt))
    got = {r["purchase_month"]: (r["orders"], r["late"]) for r in J.latest_result(spark, result).collect()}
    from parcelscope.plans import late_delivery as L
    want = {r["purchase_month"]: (r["orders"], r["late"]) for r in L.late_rate_by_month(spark, sf0001).collect()}
    assert got == want


def test_review_days_drop_resent_rows_across_files(spark, sf0001):
    from tests.conftest import duck_for
    from parcelscope.plans import late_delivery as L

    work = tempfile.mkdtemp()
    src = os.path.join(work, "reviews")
    reviews = read_table(spark, sf0001, "order_reviews")
    rows = reviews.collect()
    # Re-send the first ten rows in a later file, and again in the last one.
    resent = rows + rows[:10]
    spark.createDataFrame(resent[:120], reviews.schema).coalesce(1).write.mode("append").parquet(src)
    spark.createDataFrame(resent[120:], reviews.schema).coalesce(1).write.mode("append").parquet(src)
    result, ckpt = os.path.join(work, "result"), os.path.join(work, "ckpt")
    agg = J.review_scores_by_day_counts(folder_stream(spark, src, reviews.schema, 1))
    S._run(J.start_complete_aggregate(agg, result, ckpt))
    spark.createDataFrame(rows[:10], reviews.schema).coalesce(1).write.mode("append").parquet(src)
    agg = J.review_scores_by_day_counts(folder_stream(spark, src, reviews.schema, 1))
    S._run(J.start_complete_aggregate(agg, result, ckpt))
    got = sorted((r["creation_day"], r["reviews"], r["score_sum"] / r["reviews"], r["low_reviews"])
                 for r in J.latest_result(spark, result).collect())
    want = sorted(tuple(r) for r in duck_for(sf0001).execute(L.STREAM_REVIEW_SCORES_BY_DAY_SQL).fetchall())
    assert [(g[0], g[1], g[3]) for g in got] == [(w[0], w[1], w[3]) for w in want]
    assert all(abs(g[2] - w[2]) < 1e-9 for g, w in zip(got, want))


def test_state_rates_over_several_files_and_a_restart(spark, sf0001):
    from tests.conftest import duck_for
    from parcelscope.plans import late_delivery as L

    work = tempfile.mkdtemp()
    src = os.path.join(work, "orders")
    orders = read_table(spark, sf0001, "shop_orders")
    customers = read_table(spark, sf0001, "customers")
    _split_to_files(orders, src, 3)
    result, ckpt = os.path.join(work, "result"), os.path.join(work, "ckpt")
    for _ in range(2):
        agg = J.late_rate_by_state_counts(folder_stream(spark, src, orders.schema, 1), customers)
        S._run(J.start_complete_aggregate(agg, result, ckpt))
    got = {r["customer_state"]: (r["orders"], r["late"]) for r in J.latest_result(spark, result).collect()}
    sql = L.STREAM_LATE_RATE_BY_STATE_SQL.replace("WHERE orders >= 100", "WHERE orders >= 1")
    want = {r[0]: (r[1], r[2]) for r in duck_for(sf0001).execute(sql).fetchall()}
    assert got == want


def test_dataset_upsert_from_three_streams_with_a_restart(spark, sf0001):
    from tests.conftest import duck_for
    from parcelscope.plans.upsert import ORDER_DATASET_REBUILD_SQL, current_dataset

    work = tempfile.mkdtemp()
    frames = {name: read_table(spark, sf0001, name)
              for name in ("order_items", "shop_orders", "customers")}
    folders = {name: os.path.join(work, name) for name in frames}
    # Items are cut into more files than orders, so many arrive before their order.
    for name, parts in (("order_items", 4), ("shop_orders", 2), ("customers", 3)):
        _split_to_files(frames[name], folders[name], parts)
    state, ckpt = os.path.join(work, "state"), os.path.join(work, "ckpt")
    for _ in range(2):
        streams = [folder_stream(spark, folders[n], frames[n].schema, 1)
                   for n in ("shop_orders", "order_items", "customers")]
        S._run(J.start_order_dataset_upsert(*streams, state, ckpt))
    got = sorted(tuple(r) for r in current_dataset(spark, state).collect())
    want = sorted(tuple(r) for r in duck_for(sf0001).execute(ORDER_DATASET_REBUILD_SQL).fetchall())
    assert got == want
