"""Associations against direct formulas on whole columns."""

import random

import numpy as np
import pandas as pd
import pytest

from parcelscope.operators.associations import column_associations
from parcelscope.plans.risk import feature_associations


def _direct(rows, a, b, numbers):
    rows = rows[[a, b]].dropna()
    if rows[a].nunique() < 2 or rows[b].nunique() < 2:
        return len(rows), None
    if a in numbers and b in numbers:
        x, y = rows[a].rank(), rows[b].rank()
        return len(rows), float(np.corrcoef(x, y)[0, 1])
    if a not in numbers and b not in numbers:
        seen = pd.crosstab(rows[a], rows[b]).to_numpy(float)
        expected = seen.sum(1, keepdims=True) * seen.sum(0) / len(rows)
        return len(rows), float(np.sqrt(((seen - expected) ** 2 / expected).sum() / len(rows) / (min(seen.shape) - 1)))
    kind, number = (b, a) if a in numbers else (a, b)
    means = rows.groupby(kind)[number].transform("mean")
    return len(rows), float(np.sqrt(means.var(ddof=0) / rows[number].var(ddof=0)))


def test_associations_equal_direct_formulas(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(600):
        kind = rng.choice("aaabcd")
        size = rng.choice([1, 1, 1, 2, 5]) + (kind == "b")
        rows.append((size, size * 10 + rng.random() if rng.random() < 0.9 else None, 4.0, rng.choice([None, "x", "y"]), kind, "same", None))
    numbers, categories = ["n", "price", "fixed"], ["half", "kind", "one", "none"]
    ddl = "n int, price double, fixed double, half string, kind string, one string, none string"
    names = ["n", "price", "fixed", "half", "kind", "one", "none"]
    table = pd.DataFrame(rows, columns=names)
    got = column_associations(spark.createDataFrame(rows, ddl).repartition(4), numbers, categories).collect()
    assert len(got) == 21
    for r in got:
        orders, want = _direct(table, r["column_a"], r["column_b"], numbers)
        assert r["column_a"] < r["column_b"] and r["orders"] == orders
        assert r["association"] == (None if want is None else pytest.approx(want, abs=1e-9)), tuple(r)


def test_associations_of_the_features(spark, sf001):
    got = {(r["column_a"], r["column_b"]): r for r in feature_associations(spark, sf001).collect()}
    assert len(got) == 45 and all(abs(r["association"]) <= 1 + 1e-9 for r in got.values())
    assert got["item_count", "total_price"]["association"] > 0.05
