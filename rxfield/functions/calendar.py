"""Calendar columns of a date, as column expressions (all run inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def midnight(col: Column | str) -> Column:
    """The date as a timestamp at midnight, without time zone."""
    return _c(col).cast("timestamp_ntz")


def month_of(col: Column | str) -> Column:
    return F.month(_c(col))


def quarter_of(col: Column | str) -> Column:
    return F.quarter(_c(col))


def day_of_week(col: Column | str) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(_c(col))


def year_of(col: Column | str) -> Column:
    return F.year(_c(col))


def month_start(col: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_c(col), "month")


def format_date(col: Column | str) -> Column:
    """A date or timestamp written as yyyy-MM-dd."""
    return F.date_format(_c(col), "yyyy-MM-dd")


def format_datetime(col: Column | str) -> Column:
    """A timestamp written to the second."""
    return F.date_format(_c(col), "yyyy-MM-dd HH:mm:ss")
