"""Column functions shared by the operators."""

from rxfield.functions.calendar import (
    day_of_week,
    format_date,
    format_datetime,
    midnight,
    month_of,
    month_start,
    quarter_of,
    year_of,
)
from rxfield.functions.nulls import nan_to_null, text_or_zero, zero_fill
from rxfield.functions.stats import ols_intercept, ols_slope, pearson

__all__ = [
    "day_of_week",
    "format_date",
    "format_datetime",
    "midnight",
    "month_of",
    "month_start",
    "nan_to_null",
    "ols_intercept",
    "ols_slope",
    "pearson",
    "quarter_of",
    "text_or_zero",
    "year_of",
    "zero_fill",
]
