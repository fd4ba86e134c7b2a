"""Column helpers shared by the jobs: money rounding, ratios and calendar keys."""

from gameledger.functions.money import (
    money,
    price_in_dollars,
    ratio,
    round_half_away,
    sum_money,
)
from gameledger.functions.dates import day_of, month_start, week_start

__all__ = [
    "money",
    "price_in_dollars",
    "ratio",
    "round_half_away",
    "sum_money",
    "day_of",
    "month_start",
    "week_start",
]
