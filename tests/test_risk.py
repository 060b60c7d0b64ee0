"""Odds ratios against a direct solver, ranks within groups and the choice of orders to act on."""

import os
import random
from math import ceil

import numpy as np
import pytest

from parcelscope.operators import frames
from parcelscope.operators.frames import group_rank
from parcelscope.operators.odds import odds_ratios
from parcelscope.plans import model
from parcelscope.plans.model import _labelled
from parcelscope.plans.risk import (
    PENALTY, RISK_CATEGORIES, RISK_NUMBERS, chosen_orders, late_intervention_plan, late_risk_factors,
    risk_factor_rows)
from tests.conftest import data_root
from tests.tables import CUSTOMERS_DDL, ITEMS_DDL, ORDERS_DDL, write_catalog


def _solved(rows, label, numbers, categories, penalty):
    """Odds ratios by Newton's method on the whole table."""
    columns = {(c, ""): (rows[c] - rows[c].mean()) / rows[c].std(ddof=0) for c in numbers}
    columns |= {(c, x): (rows[c] == x).astype(float) for c in categories for x in rows[c].unique()}
    x, y = np.column_stack([np.ones(len(rows)), *columns.values()]), rows[label].to_numpy(float)
    ridge = np.full(x.shape[1], 2 * penalty)
    ridge[0] = 0
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(y) + np.diag(ridge), x.T @ (y - p) / len(y) - ridge * w)
    return dict(zip(columns, np.exp(w[1:]), strict=True))


def test_risk_factors_equal_a_direct_solver(spark, sf001):
    rows = risk_factor_rows(spark, sf001).toPandas()
    want = _solved(rows, "is_late", RISK_NUMBERS, RISK_CATEGORIES, PENALTY)
    got = {(r["factor"], r["level"]): r for r in late_risk_factors(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for (factor, level), r in got.items():
        assert r["odds_ratio"] == pytest.approx(want[factor, level], rel=1e-3)
        assert r["orders"] == (len(rows) if not level else (rows[factor] == level).sum())


def test_constant_numbers_and_labels_of_one_kind(spark):
    rows = spark.createDataFrame([(i % 2, 3.0, float(i % 3), "a" if i % 4 else "b") for i in range(40)],
                                 "late int, same double, n double, kind string")
    found = odds_ratios(rows, "late", ["same", "n"], ["kind"], 0.01)
    assert sorted((r["factor"], r["level"]) for r in found.collect()) == [("kind", "a"), ("kind", "b"), ("n", "")]
    assert odds_ratios(rows.where("late = 1"), "late", ["n"], ["kind"], 0.01).collect() == []
    assert odds_ratios(rows.limit(0), "late", ["n"], ["kind"], 0.01).collect() == []


@pytest.mark.parametrize("broadcast_rows", [frames.BROADCAST_ROWS, 0])
def test_rank_within_groups_of_any_size(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)
    rows = [(rng.choice("aaaaaaab") if i % 9 else None, i) for i in range(2000)]
    got = group_rank(spark.createDataFrame(rows, "kind string, n int").repartition(6), "kind", ["n"]).collect()
    want = {}
    for kind in ("a", "b", None):
        want |= {n: place for place, n in enumerate(sorted(n for k, n in rows if k == kind), 1)}
    assert {r["n"]: r["rank"] for r in got} == want


def test_orders_of_highest_gain_are_chosen_within_capacity(spark):
    rng = random.Random(2)
    rows = [(f"{i:04}", rng.choice("aaab"), rng.choice([0.05, 0.1, 0.2, 0.5, rng.random()])) for i in range(500)] + [("x", "c", 0.9)]
    got = chosen_orders(spark.createDataFrame(rows, "order_id string, approval_date string, late_probability double")).collect()
    want = set()
    for day in "abc":
        own = sorted((-p, i) for i, d, p in rows if d == day)
        want |= {i for p, i in own[:ceil(len(own) / 10)] if -p * 10 - 1 > 0}
    assert {r["order_id"] for r in got if r["selected"]} == want and len(got) == len(rows)


def test_chosen_orders_are_late_at_least_twice_as_often(spark):
    plan = late_intervention_plan(spark, os.path.join(data_root(), "sf0.1")).toPandas()
    assert len(plan) >= 1000 and plan["order_id"].is_unique
    assert plan[plan["selected"]]["is_late"].mean() >= 2 * plan["is_late"].mean()


@pytest.fixture
def many_partitions(spark):
    """Joins that keep 40 shuffle partitions, as those of large tables do."""
    conf = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _small_shop(spark):
    orders = [(f"o{i}", f"c{i}", "delivered", f"2018-0{3 + i % 4}-02 10:00:00", f"2018-0{3 + i % 4}-02 11:00:00", None,
               f"2018-0{3 + i % 4}-{10 + i % 9} 10:00:00", f"2018-0{3 + i % 4}-15 00:00:00") for i in range(60)]
    items = [(f"o{i}", 1, "p", "s", "2018-03-05 00:00:00", 10.0 + i, 2.0) for i in range(60)]
    customers = [(f"c{i}", f"u{i}", 1000 + i, "city", "SP" if i % 3 else "RJ") for i in range(60)]
    return write_catalog(spark, {"shop_orders": (orders, ORDERS_DDL), "order_items": (items, ITEMS_DDL),
                                 "customers": (customers, CUSTOMERS_DDL)})


def test_training_rows_need_no_task_per_shuffle_partition(spark, many_partitions):
    assert _labelled(spark, _small_shop(spark)).rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


def test_intervention_plan_trains_on_such_rows(spark, many_partitions, monkeypatch):
    class Trained(Exception):
        pass

    def seen(train, path):
        raise Trained(train.rdd.getNumPartitions())

    monkeypatch.setattr(model, "train_late_model", seen)
    with pytest.raises(Trained) as partitions:
        late_intervention_plan(spark, _small_shop(spark))
    assert partitions.value.args[0] <= spark.sparkContext.defaultParallelism
