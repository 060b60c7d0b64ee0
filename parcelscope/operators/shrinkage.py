"""Rates of small groups, drawn towards the overall rate as far as chance explains them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.operators.frames import small, stored

LEAST_STRENGTH, MOST_STRENGTH = 1.0, 1e6


def _log_gamma():
    """The logarithm of the gamma function for arrays of positive numbers. Like the other
    functions that tasks call, it is built here so that executors don't need the library."""
    def log_gamma(x: np.ndarray) -> np.ndarray:
        shift = sum(np.log(x + i) for i in range(10))
        y = x + 10
        series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - 1 / (1680 * y**7)
        return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - shift

    return log_gamma


def _beta_quantile():
    """A function for quantiles of beta distributions, for arrays of parameters."""
    log_gamma = _log_gamma()

    def below(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Probability of at most ``x``, by the continued fraction of the incomplete beta function."""
        turned = x > (a + 1) / (a + b + 2)
        x, a, b = np.where(turned, 1 - x, x), np.where(turned, b, a), np.where(turned, a, b)
        tiny = 1e-300
        c, d = np.ones_like(x), 1 / np.where(np.abs(q := 1 - (a + b) * x / (a + 1)) < tiny, tiny, q)
        value = d.copy()
        for m in range(1, 2000):
            for term in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                         -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
                d = 1 / np.where(np.abs(q := 1 + term * d) < tiny, tiny, q)
                c = np.where(np.abs(q := 1 + term / c) < tiny, tiny, q)
                value *= c * d
            if np.all(np.abs(c * d - 1) < 1e-14):
                break
        with np.errstate(divide="ignore"):
            front = np.exp(log_gamma(a + b) - log_gamma(a) - log_gamma(b) + a * np.log(x) + b * np.log1p(-x))
        return np.where(turned, 1 - front * value / a, front * value / a)

    def quantile(share: float, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = np.zeros_like(a), np.ones_like(a)
        for _ in range(60):
            middle = (low + high) / 2
            under = below(middle, a, b) < share
            low, high = np.where(under, middle, low), np.where(under, high, middle)
        return (low + high) / 2

    return quantile


def prior_strength(shapes: DataFrame, rate: float) -> float:
    """How many observations the overall rate counts for: the ``m`` from 1 to 1,000,000 that makes
    the counts of all groups together most likely, if their true rates are drawn from
    Beta(m * rate, m * (1 - rate)).

    ``shapes (size, hits, groups)`` says how many groups have the same counts. Each pass adds up the
    likelihoods of several values of m in Spark and narrows their range."""
    log_gamma = _log_gamma()

    def likelihoods(tried: np.ndarray):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                size, hits, groups = (rows[x].to_numpy(float)[:, None] for x in ("size", "hits", "groups"))
                a, b = tried * rate, tried * (1 - rate)
                each = (log_gamma(hits + a) - log_gamma(a) + log_gamma(size - hits + b) - log_gamma(b)
                        - log_gamma(size + tried) + log_gamma(tried))
                yield pd.DataFrame({"at": range(len(tried)), "likelihood": (groups * each).sum(axis=0)})
        return run

    low, high = np.log(LEAST_STRENGTH), np.log(MOST_STRENGTH)
    while high - low > 1e-6:
        tried = np.linspace(low, high, 41)
        told = (shapes.mapInPandas(likelihoods(np.exp(tried)), "at int, likelihood double")
                .groupBy("at").agg(F.sum("likelihood").alias("likelihood")).collect())
        best = max(told, key=lambda r: (r["likelihood"], -r["at"]))["at"]
        low, high = tried[max(best - 1, 0)], tried[min(best + 1, len(tried) - 1)]
    return float(np.exp((low + high) / 2))


def shrunk_rates(counts: DataFrame, group: str, size: str, hits: str, interval: float = 0.95) -> DataFrame:
    """Add ``rate``, ``low`` and ``high`` to ``counts (group, size, hits)``: each group's estimated true
    rate and the range that holds it with the probability ``interval``.

    Groups with few observations are drawn towards the overall rate (:func:`prior_strength`). If that
    is 0 or 1, so are all three."""
    counts = stored(counts.select(group, size, hits), "counts")
    total, hit = counts.agg(F.sum(size), F.sum(hits)).first()
    overall = (hit or 0) / total if total else 0.0
    if overall in (0.0, 1.0):
        return counts.withColumns({name: F.lit(overall) for name in ("rate", "low", "high")})
    shapes = stored(counts.groupBy(F.col(size).alias("size"), F.col(hits).alias("hits")).agg(F.count("*").alias("groups")), "shapes")
    strength, quantile = prior_strength(shapes, overall), _beta_quantile()

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            a = rows["hits"].to_numpy(float) + strength * overall
            b = (rows["size"] - rows["hits"]).to_numpy(float) + strength * (1 - overall)
            yield rows[["size", "hits"]].assign(rate=a / (a + b), low=quantile((1 - interval) / 2, a, b),
                                                high=quantile((1 + interval) / 2, a, b))

    found = shapes.mapInPandas(ranges, "size bigint, hits bigint, rate double, low double, high double")
    found = small(stored(found.toDF(size, hits, "rate", "low", "high"), "rates"))
    return counts.join(found, [size, hits]).select(group, size, hits, "rate", "low", "high")
