"""Comparing a Spark result with rows from DuckDB, ignoring row order unless asked."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01")) if v == v.quantize(Decimal("0.01")) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, digits: int = 6):
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def _key(r):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in r)


def assert_same_rows(spark_df, duck_rows, *, ordered: bool = False, digits: int = 6):
    got = normalise([tuple(r) for r in spark_df.collect()], digits)
    want = normalise(duck_rows, digits)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
