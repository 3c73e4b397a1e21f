"""Column expressions shared by the analyses."""

from bazaar.functions.measures import (
    MONEY,
    calendar_days,
    fractional_days,
    fractional_hours,
    mean2,
    money,
    month_start,
    percent,
    quarter_start,
    round_ratio,
    share_of_all,
    sum_of_pairs,
    top,
    total,
)

__all__ = [
    "MONEY",
    "calendar_days",
    "fractional_days",
    "fractional_hours",
    "mean2",
    "money",
    "month_start",
    "percent",
    "quarter_start",
    "round_ratio",
    "share_of_all",
    "sum_of_pairs",
    "top",
    "total",
]
