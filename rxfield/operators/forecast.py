"""Monthly sales of each territory, forecast by exponential smoothing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxfield.functions.calendar import month_start

#: Months held back to test the forecast, and months forecast after the last known one.
HORIZON = 3
#: How much of each month's surprise the level may take on; 0 keeps the mean.
WEIGHTS = np.linspace(0, 0.6, 13)


def smoothed(history: np.ndarray) -> float:
    """The level after the last month, with the weight that would have forecast this history best.

    The level starts at the mean of the history. A weight other than 0 has to earn its place by
    a clearly smaller error, since a short history favours chance patterns.
    """
    level, error = np.full(len(WEIGHTS), history.mean()), np.zeros(len(WEIGHTS))
    for value in history:
        error += np.abs(value - level)
        level = level + WEIGHTS * (value - level)
    best = int(np.argmin(error))
    return float(level[best] if error[best] < 0.9 * error[0] else level[0])


def monthly_grid(sales: DataFrame, territories: DataFrame) -> DataFrame:
    """Each territory's sales in every month from the first to the last with a sale anywhere, 0 without any."""
    dated = sales.where("sale_date is not null")
    span = dated.agg(month_start(F.min("sale_date")).alias("first"), month_start(F.max("sale_date")).alias("last")).first()
    months = F.sequence(F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date"), F.expr("interval 1 month"))
    totals = dated.groupBy("territory_id", month_start("sale_date").alias("month")).agg(F.sum("sale_amount").alias("total"))
    return (
        territories.select("territory_id", F.explode(months).alias("month"))
        .join(totals, ["territory_id", "month"], "left")
        .select("territory_id", "month", F.coalesce("total", F.lit(0)).cast("decimal(25,2)").alias("actual"))
    )


def sales_forecast(sales: DataFrame, territories: DataFrame) -> DataFrame:
    """A forecast for the last three known months and the three after them, for every territory.

    Test months are forecast from the months before them only. ``baseline`` is the mean of
    the months that a forecast may use. With fewer than four known months there are no rows.
    """

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month")
        if len(rows) <= HORIZON:
            return rows.assign(is_test=True, baseline=0.0, forecast=0.0).iloc[:0]
        known = rows["actual"].to_numpy(float)
        last = pd.Timestamp(rows["month"].iloc[-1])
        future = [(last + pd.DateOffset(months=i + 1)).date() for i in range(HORIZON)]
        tests = rows.iloc[-HORIZON:].assign(is_test=True)
        ahead = pd.DataFrame({"territory_id": rows["territory_id"].iloc[0], "month": future, "actual": None, "is_test": False})
        parts = [part.assign(baseline=seen.mean(), forecast=smoothed(seen))
                 for part, seen in ((tests, known[:-HORIZON]), (ahead, known))]
        return pd.concat([p.astype({"actual": object}) for p in parts])

    schema = "territory_id bigint, month date, actual decimal(25,2), is_test boolean, baseline double, forecast double"
    forecasts = monthly_grid(sales, territories).groupBy("territory_id").applyInPandas(forecast, schema)
    return forecasts.select("territory_id", "month", "is_test", "actual", "baseline", "forecast")
