"""Reusable column expressions: keys, lenient text casts and exact arithmetic."""

from ledgerline.functions.arith import exact_ratio, pct, rounded_mean, rounded_ratio, safe_divide
from ledgerline.functions.casts import (
    lenient_date,
    lenient_decimal,
    lenient_integer,
    lenient_timestamp,
)
from ledgerline.functions.dates import date_range_filter, period_start, validate_window
from ledgerline.functions.keys import full_key, short_key, surrogate_key

__all__ = [
    "date_range_filter",
    "exact_ratio",
    "full_key",
    "lenient_date",
    "lenient_decimal",
    "lenient_integer",
    "lenient_timestamp",
    "pct",
    "period_start",
    "rounded_mean",
    "rounded_ratio",
    "safe_divide",
    "short_key",
    "surrogate_key",
    "validate_window",
]
