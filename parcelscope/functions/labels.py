"""Labels and bins used in the late-delivery reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Promised-window bins in days, closed on the right: (ordinal, label, lower, upper).
# An upper bound of None means "above the lower bound".
PROMISED_DAY_BINS = (
    (1, "<=7", 0.0, 7.0),
    (2, "8-14", 7.0, 14.0),
    (3, "15-21", 14.0, 21.0),
    (4, "22-30", 21.0, 30.0),
    (5, ">30", 30.0, None),
)

ON_TIME, LATE = "on_time", "late"
SINGLE_SELLER, MULTI_SELLER = "single", "multi"


def promised_days_bin(days: Column, bins=PROMISED_DAY_BINS) -> tuple[Column, Column]:
    """Right-closed bins: returns (ordinal, label); both null outside every bin.

    ``Bucketizer`` and ``width_bucket`` close bins on the left, so 7.0 would land in
    the second bin; a ``when`` chain keeps (0, 7] semantics.
    """
    ordinal = None
    label = None
    for n, name, lo, hi in bins:
        cond = days > F.lit(lo) if hi is None else (days > F.lit(lo)) & (days <= F.lit(hi))
        ordinal = F.when(cond, F.lit(n)) if ordinal is None else ordinal.when(cond, F.lit(n))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return ordinal, label


def outcome_label(label: Column) -> Column:
    """0 -> 'on_time', 1 -> 'late'; any other value maps to null."""
    return F.when(label == 0, F.lit(ON_TIME)).when(label == 1, F.lit(LATE))


def seller_group(seller_count: Column) -> Column:
    """'multi' for more than one seller, else 'single' (an order without items is single)."""
    return F.when(seller_count > 1, F.lit(MULTI_SELLER)).otherwise(F.lit(SINGLE_SELLER))


def group_size_label(name: Column, n: Column) -> Column:
    """``name``, a line break, then ``(n=95.181)`` with a dot between thousands."""
    return F.concat(name, F.lit("\n(n="), F.translate(F.format_number(n, 0), ",", "."), F.lit(")"))
