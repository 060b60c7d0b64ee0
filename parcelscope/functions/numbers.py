"""Numeric helpers: rounding as analysts expect it and exact money totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as a fixed-point decimal so that the total does not depend on the
# order in which partitions are combined; two decimal places hold cents.
MONEY_TYPE = "decimal(18,2)"


def round_half_even(c: Column, digits: int = 2) -> Column:
    """Round to ``digits`` places, ties to even, by scaling: ``rint(x * 10^d) / 10^d``.

    This reproduces the usual dataframe rounding of shares and rates (0.125 -> 0.12,
    0.545 -> 0.55 because 54.5 is not exactly representable).
    """
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money column, returned as a double; a sum over no values is null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast(MONEY_TYPE)).cast("double")
