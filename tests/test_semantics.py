"""Small cases for the semantics that are easy to get wrong."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelscope.functions.labels import promised_days_bin
from parcelscope.functions.numbers import round_half_even
from parcelscope.operators.audit import relationship_stats
from parcelscope.operators.frames import global_rank
from parcelscope.operators.guards import KeyNotUniqueError, checked_left_join
from parcelscope.operators.quantiles import exact_quantiles
from parcelscope.plans import late_delivery as L
from parcelscope.plans import datasets as D
from tests.tables import CUSTOMERS_DDL, ITEMS_DDL, ORDERS_DDL, write_catalog


def _order(oid, cid, status, delivered, estimate="2018-01-10 00:00:00",
           approved="2018-01-01 11:00:00"):
    return (oid, cid, status, "2018-01-01 10:00:00", approved, "2018-01-02 10:00:00",
            delivered, estimate)


@pytest.fixture(scope="module")
def small(spark):
    orders = [
        _order("at", "c1", "delivered", "2018-01-10 00:00:00"),        # exactly at the estimate
        _order("after", "c2", "delivered", "2018-01-10 00:00:01"),     # one second later
        _order("never", "c3", "shipped", None),                       # not delivered
        _order("upper", "c4", "Delivered", "2018-01-11 00:00:00"),    # wrong case: not cohort
        _order("blank", "c5", "delivered", " 2018-01-11 00:00:00"),   # padded: unparseable
        _order("nocust", "zz", "delivered", "2018-01-12 00:00:00"),   # customer missing
    ]
    items = [("at", 1, "p1", "s1", "2018-01-03 00:00:00", 10.0, 1.0),
             ("at", 2, "p2", "s2", "2018-01-03 00:00:00", 5.5, 0.0),
             ("after", 1, "p1", "s1", "2018-01-03 00:00:00", None, None)]
    customers = [(f"c{i}", f"u{i}", 1000 + i, "city", "SP") for i in range(1, 6)]
    return write_catalog(spark, {"shop_orders": (orders, ORDERS_DDL),
                                 "order_items": (items, ITEMS_DDL),
                                 "customers": (customers, CUSTOMERS_DDL)})


def test_late_label_is_strict_and_target_never_null(spark, small):
    cohort = dict(L.late_label_cohort(spark, small).collect())
    assert cohort == {"at": 0, "after": 1, "nocust": 1}
    target = dict(L.late_label_all(spark, small).collect())
    assert target == {"at": 0, "after": 1, "never": 0, "upper": 1, "blank": 0, "nocust": 1}


def test_order_without_customer_stays_in_base_but_not_in_state_rates(spark, small):
    base = {r["order_id"]: r for r in D.late_delivery_analysis_base(spark, small).collect()}
    assert set(base) == {"at", "after", "nocust"}
    assert base["nocust"]["customer_state"] is None
    assert base["nocust"]["item_count"] is None and base["nocust"]["total_price"] is None
    states = L.late_rate_by_state(spark, small, min_orders=1).collect()
    assert [(r["customer_state"], r["orders"]) for r in states] == [("SP", 2)]


def test_rollup_of_null_prices_is_zero_and_no_items_is_single(spark, small):
    totals = {r["order_id"]: r for r in D.item_totals(spark, small).collect()}
    assert totals["after"]["total_order_value"] == 0.0
    assert totals["at"]["total_order_value"] == 15.5 and totals["at"]["total_items"] == 2
    groups = {r["seller_group"]: r["orders"] for r in L.late_rate_by_sellers(spark, small).collect()}
    assert groups == {"multi": 1, "single": 2}


def test_checked_join_fails_on_unused_repeated_right_key(spark):
    left = spark.createDataFrame([("o1", "c1")], "order_id string, customer_id string")
    right = spark.createDataFrame([("c1", "x"), ("c9", "y"), ("c9", "z")],
                                  "customer_id string, customer_city string")
    with pytest.raises(KeyNotUniqueError):
        checked_left_join(left, right, "customer_id", "many_to_one")


def test_orphans_and_repeats_treat_null_as_a_key(spark):
    child = spark.createDataFrame([("a",), (None,), (None,)], "k string")
    parent = spark.createDataFrame([("a",)], "k string")
    parent_with_null = spark.createDataFrame([("a",), (None,)], "k string")
    one = relationship_stats("e", child, "k", parent, "k").first()
    two = relationship_stats("e", child, "k", parent_with_null, "k").first()
    assert (one["orphans"], one["repeated_key_rows"], one["child_rows"]) == (2, 1, 3)
    assert two["orphans"] == 0


def test_day_fraction_ignores_session_zone_changes(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        # The second pair ends at midnight of a spring-forward day: that wall-clock time
        # does not exist in the session zone, yet the window is exactly 14 days.
        df = spark.createDataFrame(
            [("2017-10-14 12:00:00", "2017-10-15 12:00:00", "2018-01-01 10:00:00"),
             ("2017-10-01 00:00:00", "2017-10-15 00:00:00", "2018-01-01 10:00:00")],
            "a string, b string, m string")
        from parcelscope.functions.times import day_fraction_between, parse_time
        rows = df.select(day_fraction_between(parse_time("a"), parse_time("b")).alias("d"),
                         F.weekday(parse_time("m")).alias("w")).collect()
        assert [r["d"] for r in rows] == [1.0, 14.0] and rows[0]["w"] == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_bins_are_closed_on_the_right(spark):
    df = spark.createDataFrame([(x,) for x in (0.0, 7.0, 7.5, 14.0, 30.0, 30.1)], "d double")
    ordinal, _ = promised_days_bin(F.col("d"))
    assert [r[0] for r in df.select(ordinal).collect()] == [None, 1, 2, 2, 4, 5]


def test_rounding_matches_dataframe_rounding(spark):
    df = spark.createDataFrame([(x,) for x in (0.125, 1.005, 1.015, 0.545)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"))).collect()]
    assert got == [float(np.round(x, 2)) for x in (0.125, 1.005, 1.015, 0.545)]
    assert got == [0.12, 1.0, 1.01, 0.55]


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    got = {r["p"]: r["quantile"] for r in exact_quantiles(df, "v", (0.25, 0.5, 0.75)).collect()}
    assert got == {0.25: 1.75, 0.5: 2.5, 0.75: 4.75}


def test_exact_quantiles_match_brute_force_with_groups_and_hot_values(spark):
    rng = random.Random(5)
    rows = []
    for g in range(4):
        n = rng.randint(1, 300)
        for _ in range(n):
            v = 7.0 if rng.random() < 0.35 else round(rng.uniform(-10, 50), 3)
            rows.append((g, v))
    rows.append((9, None))
    df = spark.createDataFrame(rows, "g int, v double").repartition(5)
    probs = (0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0)
    got = {(r["g"], r["p"]): r["quantile"]
           for r in exact_quantiles(df, "v", probs, ["g"], partitions=6).collect()}
    for g in range(4):
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12, abs=1e-12)
    assert not any(k[0] == 9 for k in got)


def test_global_rank_matches_sorting(spark):
    rows = [(f"id{i:03d}", float(i % 17)) for i in range(200)]
    df = spark.createDataFrame(rows, "id string, score double").repartition(7)
    ranked = global_rank(df, [F.desc("score"), F.asc("id")], partitions=5).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted((r["rank"], r["id"]) for r in ranked) == [(i + 1, r[0]) for i, r in enumerate(expected)]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    a = L.late_rate_by_state(spark, sf001).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = L.late_rate_by_state(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_window_bins_and_non_positive_add_up_to_the_cohort(spark, sf001):
    bins = sum(r["orders"] for r in L.late_rate_by_window(spark, sf001).collect())
    non_pos = L.non_positive_windows(spark, sf001).first()["non_positive"]
    cohort = L.delivered_cohort(spark, sf001).count()
    assert bins + non_pos == cohort


def test_key_is_unique_counts_two_nulls_as_a_repeat(spark):
    from parcelscope.operators.guards import key_is_unique

    assert key_is_unique(spark.createDataFrame([("a",), ("b",), (None,)], "k string"), "k")
    assert not key_is_unique(spark.createDataFrame([("a",), (None,), (None,)], "k string"), "k")


def test_model_features_are_known_at_approval():
    from parcelscope.operators.orders import APPROVAL_TIME_FEATURES, CARRIER, DELIVERED
    from parcelscope.plans.model import FEATURE_SOURCES

    sources = {s for cols in FEATURE_SOURCES.values() for s in cols}
    assert sources <= set(APPROVAL_TIME_FEATURES)
    assert not sources & {CARRIER, DELIVERED, "order_status", "review_score"}


def test_equal_rates_are_ordered_by_state(spark):
    from parcelscope.plans.late_delivery import late_rate_by_state_from_base

    rows = [("BA", 1), ("BA", 0), ("AL", 0), ("AL", 1), ("SP", 1), ("SP", 1)]
    base = spark.createDataFrame(rows, "customer_state string, is_late int")
    got = [r["customer_state"] for r in late_rate_by_state_from_base(base, min_orders=1).collect()]
    assert got == ["SP", "AL", "BA"]


def test_exact_quantiles_can_keep_groups_without_values(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 4.0), (2, None)], "g int, v double")
    got = sorted((r["g"], r["quantile"]) for r in exact_quantiles(
        df, "v", (0.5,), ["g"], keep_empty_groups=True).collect())
    assert got == [(1, 3.0), (2, None)]


def test_ranks_are_whole_when_rows_outnumber_the_range_sample(spark, tmp_path):
    path = str(tmp_path / "scores")
    (spark.range(150_000).select("id", (F.xxhash64("id") % 5_000).cast("double").alias("score"), F.col("id").alias("other"))
     .coalesce(2).write.parquet(path))
    ranked = global_rank(spark.read.parquet(path), [F.desc("score"), F.asc("id")], partitions=7)
    found = ranked.select("rank").agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(found) == (150_000, 1, 150_000)


def test_a_time_with_a_line_break_at_its_end_is_unparseable(spark):
    from parcelscope.functions.times import parse_time

    df = spark.createDataFrame([("2017-01-02 03:04:05",), ("2017-01-02 03:04:05\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_time("t")).collect()] == [False, True]


def test_injected_faults_change_only_the_rows_named(spark):
    from parcelscope.operators.contracts import inject_faults

    df = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "x")], "k string, s string")
    out = inject_faults(df, "k", {"a": {"s": "bad"}, "b": {"k": "a"}})
    assert sorted(map(tuple, out.collect())) == [("a", "bad"), ("a", "x"), ("c", "x")]
