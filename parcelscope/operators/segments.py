"""Change points: cut a series of counts into the segments that explain it best."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def _cuts():
    """A function that finds where a series is cut, built here so that it travels whole:
    executors don't need the library for it."""
    def cuts(size: np.ndarray, hits: np.ndarray) -> tuple[int, ...]:
        n, total, hit = len(size), np.r_[0, np.cumsum(size)], np.r_[0, np.cumsum(hits)]
        term = lambda part, whole: np.where(part > 0, part * np.log(np.maximum(part, 1) / whole), 0.0)
        # Least cost of the first j steps, and the cuts that reach it.
        cost, found = np.zeros(n + 1), [()] * (n + 1)
        for j in range(1, n + 1):
            sizes, inside = total[j] - total[:j], hit[j] - hit[:j]
            costs = cost[:j] - 2 * (term(inside, sizes) + term(sizes - inside, sizes))
            costs[1:] += 2 * np.log(n)
            cost[j] = costs.min()
            equal = np.flatnonzero(costs <= cost[j] + 1e-9 * max(1.0, abs(cost[j])))
            found[j] = min(((*found[i], int(i)) if i else () for i in equal), key=lambda x: (len(x), x))
        return found[n]

    return cuts


def best_segments(series: DataFrame, group: str, step: str, size: str, hits: str) -> DataFrame:
    """``(group, first, last, size, hits)``: consecutive steps of each group with one rate.

    ``series`` holds the ``hits`` among ``size`` for each group and step.  Of all ways to cut a
    group's series, the one of the least cost is taken: a segment costs minus twice its binomial
    log-likelihood, and each cut twice the logarithm of the series' length, so noise doesn't pay.
    Ties go to fewer cuts, then to earlier ones.

    Each group is one task's work, quadratic in its number of steps, so let these be weeks or
    days rather than events.
    """
    cuts = _cuts()
    names = [group, "first", "last", size, hits]

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(step)
        starts = [0, *cuts(rows[size].to_numpy(), rows[hits].to_numpy())]
        ends = [*starts[1:], len(rows)]
        sums = [(rows[size].iloc[a:b].sum(), rows[hits].iloc[a:b].sum()) for a, b in zip(starts, ends, strict=True)]
        return pd.DataFrame({group: rows[group].iloc[0], "first": rows[step].iloc[starts].to_numpy(),
                             "last": rows[step].iloc[[b - 1 for b in ends]].to_numpy(),
                             size: [x for x, _ in sums], hits: [x for _, x in sums]})[names]

    kinds = dict(series.dtypes)
    return series.select(group, step, size, hits).groupBy(group).applyInPandas(
        split, f"{group} {kinds[group]}, first {kinds[step]}, last {kinds[step]}, {size} bigint, {hits} bigint")
