"""Column expressions shared by the jobs."""

from parcelscope.functions.labels import (
    PROMISED_DAY_BINS, group_size_label, outcome_label, promised_days_bin, seller_group)
from parcelscope.functions.numbers import money_sum, round_half_even
from parcelscope.functions.times import (
    TIME_FORMAT, day_fraction_between, parse_time, purchase_hour, purchase_month,
    purchase_weekday)

__all__ = [
    "PROMISED_DAY_BINS", "TIME_FORMAT", "day_fraction_between", "group_size_label",
    "money_sum", "outcome_label", "parse_time", "promised_days_bin", "purchase_hour",
    "purchase_month", "purchase_weekday", "round_half_even", "seller_group",
]
