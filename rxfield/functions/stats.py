"""Statistics as aggregate expressions that return NULL, not an error, on degenerate input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _d(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")


def pearson(x: Column | str, y: Column | str) -> Column:
    """Sample Pearson correlation; NULL below two points or when a side is constant.

    ``F.corr`` raises on a zero variance under ANSI mode, hence the explicit form.
    """
    xd, yd = _d(x), _d(y)
    denom = F.stddev_samp(xd) * F.stddev_samp(yd)
    return F.when(denom > 0, F.try_divide(F.covar_samp(xd, yd), denom))


def ols_slope(y: Column | str, x: Column | str) -> Column:
    """Least-squares slope of y on x; NULL below two points or for a constant x."""
    return F.when(F.var_pop(_d(x)) > 0, F.regr_slope(_d(y), _d(x)))


def ols_intercept(y: Column | str, x: Column | str) -> Column:
    return F.when(F.var_pop(_d(x)) > 0, F.regr_intercept(_d(y), _d(x)))
