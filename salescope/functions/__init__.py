"""Column expressions shared by the operators."""

from salescope.functions.keys import invoice_of, line_block
from salescope.functions.parsing import (
    parse_count,
    parse_litres,
    parse_money,
    parse_sale_date,
    point_latitude,
    point_longitude,
)
from salescope.functions.rounding import (
    exact_mean,
    half_away_ratio,
    mean_of_sums,
    money,
    money_cents,
    percent_change,
    rounded_mean,
)
from salescope.functions.sampling import keyed_keep

__all__ = [
    "exact_mean",
    "half_away_ratio",
    "invoice_of",
    "keyed_keep",
    "line_block",
    "mean_of_sums",
    "money",
    "money_cents",
    "parse_count",
    "parse_litres",
    "parse_money",
    "parse_sale_date",
    "percent_change",
    "point_latitude",
    "point_longitude",
    "rounded_mean",
]
