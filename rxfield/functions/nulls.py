"""Null handling: the zero fill of the enriched table and NaN clean-up before a write."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def text_or_zero(col: Column | str) -> Column:
    """A value as text, with a missing value as the text '0'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit("0"))


def zero_fill(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Replace every NULL with 0, or '0' in text columns, except in ``keep``.

    Numbers keep their type (a decimal 0 stays a decimal); columns of other types,
    such as dates, are left as they are.
    """
    keep = set(keep)
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in keep:
            cols.append(c)
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.coalesce(c, F.lit("0")).alias(f.name))
        elif isinstance(f.dataType, T.NumericType):
            cols.append(F.coalesce(c, F.lit(0).cast(f.dataType)).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN in floating columns into NULL, so checks and writers see a missing value."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            cols.append(F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
