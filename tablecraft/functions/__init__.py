"""Column expressions shared by operators and analyses."""

from tablecraft.functions.numbers import exact_mean, rounded_ratio
from tablecraft.functions.dates import (
    aligned_week_start,
    monday_week_start,
    parse_timestamp_strict,
    parse_us_date,
    yyyymmdd,
)
from tablecraft.functions.text import leading_int, split_items, strict_number
from tablecraft.functions.shape import conform

__all__ = [
    "exact_mean",
    "rounded_ratio",
    "aligned_week_start",
    "monday_week_start",
    "parse_timestamp_strict",
    "parse_us_date",
    "yyyymmdd",
    "leading_int",
    "split_items",
    "strict_number",
    "conform",
]
