"""Column functions: calendar fields, text forms of dates, zero fill and NaN clean-up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rxfield.functions import calendar, nulls, stats


def test_calendar_fields(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 2, 29),), (dt.date(2023, 1, 1),), (dt.date(2024, 12, 31),), (None,)], "d date"
    )
    got = df.select(
        calendar.month_of("d"), calendar.quarter_of("d"), calendar.day_of_week("d"), calendar.year_of("d"),
        calendar.month_start("d"), calendar.midnight("d"), calendar.format_date("d"),
    ).collect()
    assert tuple(got[0]) == (2, 1, 3, 2024, dt.date(2024, 2, 1), dt.datetime(2024, 2, 29), "2024-02-29")
    assert tuple(got[1])[:4] == (1, 1, 6, 2023)
    assert tuple(got[2])[:4] == (12, 4, 1, 2024)
    assert all(v is None for v in got[3])


def test_format_datetime(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 5, 7, 8, 9),)], "t timestamp_ntz")
    assert df.select(calendar.format_datetime("t")).first()[0] == "2024-03-05 07:08:09"


def test_zero_fill_keeps_types_and_dates(spark):
    df = spark.createDataFrame(
        [(None, None, None, None, None)], "k bigint, s string, m decimal(15,2), x double, d date"
    )
    out = nulls.zero_fill(df, keep=["d"])
    assert out.dtypes == df.dtypes
    assert tuple(out.first()) == (0, "0", Decimal("0.00"), 0.0, None)


def test_nan_to_null_and_text_or_zero(spark):
    df = spark.createDataFrame([(float("nan"), 1), (2.0, None)], "x double, k bigint")
    assert [r[0] for r in nulls.nan_to_null(df).collect()] == [None, 2.0]
    assert [r[0] for r in df.select(nulls.text_or_zero("k")).collect()] == ["1", "0"]


def test_statistics_are_null_on_degenerate_input(spark):
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    row = one.agg(stats.pearson("x", "y"), stats.ols_slope("y", "x"), stats.ols_intercept("y", "x")).first()
    assert tuple(row) == (None, None, None)
    empty = one.where(F.lit(False))
    assert tuple(empty.agg(stats.pearson("x", "y")).first()) == (None,)
