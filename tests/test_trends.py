"""Survival curves, change points and shrunk rates against plain versions of their definitions."""

import itertools
import math
import random

import numpy as np
import pytest

from parcelscope.operators.segments import _cuts, best_segments
from parcelscope.operators.shrinkage import _beta_quantile, _log_gamma, shrunk_rates
from parcelscope.operators.survival import arrival_curve
from parcelscope.plans import trends as T
from tests.compare import rows_equal
from tests.conftest import duck_for


def test_delivery_time_curves_equal_their_sql(spark, sf001):
    got = T.delivery_time_curves(spark, sf001)
    want = duck_for(sf001).execute(T.DELIVERY_TIME_CURVES_SQL)
    assert got.columns == [x[0] for x in want.description]
    ok, why = rows_equal(got.collect(), want.fetchall())
    assert ok, why


def test_arrival_curve_equals_a_plain_loop(spark):
    rng = random.Random(1)
    cases = [(rng.choice("ab"), rng.randint(0, 9), rng.random() < 0.7) for _ in range(80)] + [("c", 3, False), ("d", 0, True)]
    want = []
    for group in "abcd":
        left = 1.0
        for day in range(10):
            own = [x for x in cases if x[0] == group and x[1] >= day]
            now = sum(x[1] == day and x[2] for x in own)
            if now:
                left *= 1 - now / len(own)
                want.append((group, day, len(own), now, 1 - left))
    got = arrival_curve(spark.createDataFrame(cases, "kind string, day int, done boolean"), "kind", "day", "done").collect()
    ok, why = rows_equal(got, want)
    assert ok, why


def _cost(series, cuts):
    total = 2 * math.log(len(series)) * len(cuts)
    for a, b in itertools.pairwise([0, *cuts, len(series)]):
        n, hits = (sum(x[i] for x in series[a:b]) for i in (0, 1))
        total -= 2 * sum(k * math.log(k / n) for k in (hits, n - hits) if k)
    return total


def test_cuts_are_the_best_of_all_ways_to_cut():
    rng, cuts = random.Random(2), _cuts()
    for _ in range(60):
        shift = rng.randint(0, 8)
        series = [(n := rng.randint(1, 40), sum(rng.random() < (0.1 if i < shift else 0.6) for _ in range(n))) for i in range(8)]
        ways = [x for k in range(8) for x in itertools.combinations(range(1, 8), k)]
        want = min(ways, key=lambda x: (round(_cost(series, x), 7), len(x), x))
        assert cuts(*np.array(series).T) == want


def test_planted_shifts_are_found_and_flat_series_have_none(spark):
    rng = random.Random(3)
    late = lambda n, share: sum(rng.random() < share for _ in range(n))
    rows = [("flat", i, 200, late(200, 0.1)) for i in range(100)] + [("up", i, 200, late(200, 0.05 if i < 60 else 0.2)) for i in range(100)]
    rows += [("one", 5, 3, 0), (None, 1, 2, 2)]
    found = best_segments(spark.createDataFrame(rows, "kind string, week int, n bigint, late bigint"), "kind", "week", "n", "late").collect()
    assert sorted((str(r["kind"]), r["first"], r["last"]) for r in found) == [
        ("None", 1, 1), ("flat", 0, 99), ("one", 5, 5), ("up", 0, 59), ("up", 60, 99)]


def test_change_points_cover_every_order_once(spark, sf001):
    rows = sorted(T.late_rate_change_points(spark, sf001).collect())
    assert all(a["customer_state"] != b["customer_state"] or a["last_week"] < b["first_week"] for a, b in itertools.pairwise(rows))
    assert all(r["first_week"].weekday() == r["last_week"].weekday() == 0 and r["late_pct"] <= 100 for r in rows)
    from parcelscope.plans.late_delivery import late_label_cohort
    assert sum(r["orders"] for r in rows) == late_label_cohort(spark, sf001).count()


def test_beta_quantiles_and_log_gamma():
    x = np.array([1e-6, 0.3, 1.0, 2.5, 40.0, 1e6])
    assert _log_gamma()(x) == pytest.approx([math.lgamma(v) for v in x], rel=1e-12, abs=1e-12)
    quantile = _beta_quantile()
    a = np.array([1.0, 3.0, 1.0])
    assert quantile(0.3, a, np.ones(3)) == pytest.approx(0.3 ** (1 / a), rel=1e-9)
    # Quantiles of Beta(a, b) for whole a and b, by the binomial tail they stand for.
    for a, b in ((2, 9), (30, 400), (700, 80)):
        q = float(quantile(0.975, np.array([float(a)]), np.array([float(b)]))[0])
        n = a + b - 1
        tail = sum(math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(q) + (n - k) * math.log1p(-q))
                   for k in range(a, n + 1))
        assert tail == pytest.approx(0.975, abs=1e-8)


def test_ranges_cover_simulated_true_rates(spark):
    rng = random.Random(4)
    true = [rng.betavariate(4, 36) for _ in range(3000)]
    rows = [(i, n := rng.choice([1, 3, 10, 60, 400]), sum(rng.random() < p for _ in range(n))) for i, p in enumerate(true)]
    got = shrunk_rates(spark.createDataFrame(rows, "id int, n bigint, hits bigint"), "id", "n", "hits").collect()
    assert len(got) == len(true)
    assert 0.93 < sum(r["low"] <= true[r["id"]] <= r["high"] for r in got) / len(got) < 0.97
    overall = sum(r["hits"] for r in got) / sum(r["n"] for r in got)
    assert all(min(r["hits"] / r["n"], overall) <= r["rate"] <= max(r["hits"] / r["n"], overall) for r in got)
    assert {tuple(r)[3:] for r in shrunk_rates(spark.createDataFrame([(1, 5, 0), (2, 1, 0)], "id int, n bigint, hits bigint"),
                                               "id", "n", "hits").collect()} == {(0.0, 0.0, 0.0)}


def test_risk_of_every_zip_prefix(spark, sf001):
    rows = T.late_risk_by_zip_prefix(spark, sf001).collect()
    assert rows and all(0 <= r["low_pct"] < r["late_pct"] < r["high_pct"] <= 100 for r in rows)
