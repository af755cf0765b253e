"""Engagement statistics: how an HCP's interactions go with their sales.

The points are one row per engaged HCP, so every statistic here is one aggregate over
a table the size of the HCP dimension. The bootstrap band draws replicates with
seeded Poisson(1) weights: each point is expanded into its replicate weights inside
the task that holds it and the weighted sums are partially aggregated before any
shuffle, so the replicate count multiplies CPU work, not shuffled rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxfield.functions.nulls import text_or_zero
from rxfield.functions.stats import ols_intercept, ols_slope, pearson


def engagement_correlation(points: DataFrame) -> DataFrame:
    """Number of points and the sample Pearson r of interactions and sales."""
    return points.agg(
        F.count(F.lit(1)).alias("n_points"),
        pearson("total_interactions", "total_sales").alias("correlation"),
    )


def engagement_trend(points: DataFrame) -> DataFrame:
    """The least-squares line of total sales on interactions."""
    return points.agg(
        F.count(F.lit(1)).alias("n_points"),
        ols_slope("total_sales", "total_interactions").alias("slope"),
        ols_intercept("total_sales", "total_interactions").alias("intercept"),
    )


def engagement_correlation_by_specialty(points: DataFrame, hcps: DataFrame) -> DataFrame:
    """The engagement correlation within each HCP specialty ('0' when unknown)."""
    return (
        points.join(hcps.select("hcp_id", "specialty"), "hcp_id", "left")
        .withColumn("specialty", text_or_zero("specialty"))
        .groupBy("specialty")
        .agg(
            F.count(F.lit(1)).alias("n_points"),
            pearson("total_interactions", "total_sales").alias("correlation"),
        )
    )


# Poisson(1) cumulative probabilities P(K <= k) for k = 0..12: e^-1 * sum_{i<=k} 1/i!.
_POISSON1_CDF = [math.exp(-1) * sum(1 / math.factorial(i) for i in range(k + 1)) for k in range(13)]


def _uniform(seed: int, *cols: Column) -> Column:
    """A uniform [0, 1) draw that depends only on the seed and the given values."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)


def _poisson1(u: Column) -> Column:
    """Inverse-CDF draw of a Poisson(1) count from a uniform value."""
    expr = F.lit(len(_POISSON1_CDF))
    for k in reversed(range(len(_POISSON1_CDF))):
        expr = F.when(u < _POISSON1_CDF[k], F.lit(k)).otherwise(expr)
    return expr


def engagement_trend_band(
    points: DataFrame,
    *,
    n_boot: int = 1000,
    grid: int = 100,
    level: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Bootstrap band of the engagement line at ``grid`` points across the x range.

    Replicate 0 is the data itself (weight 1 per point); replicates 1..n_boot weight
    each point by a Poisson(1) count drawn from a hash of the seed, the replicate and
    the HCP id, which makes the band repeatable and independent of partitioning.
    Per replicate only five weighted sums are kept, so the shuffle carries at most
    ``n_boot + 1`` rows per task. The sums are exact decimals (counts and cents), so
    the result is the same bit for bit however the points are partitioned.
    """
    x = F.col("total_interactions").cast("decimal(20,0)")
    y = F.col("total_sales").cast("decimal(25,2)")
    reps = F.explode(F.sequence(F.lit(0), F.lit(n_boot))).alias("b")
    weighted = points.select("hcp_id", x.alias("x"), y.alias("y"), reps)
    w = F.when(F.col("b") == 0, F.lit(1)).otherwise(_poisson1(_uniform(seed, F.col("b"), F.col("hcp_id"))))
    weighted = weighted.withColumn("w", w.cast("decimal(5,0)")).where(F.col("w") > 0)
    wx = F.col("w") * F.col("x")
    sums = weighted.groupBy("b").agg(
        F.sum("w").alias("sw"),
        F.sum(wx).alias("sx"),
        F.sum(F.col("w") * F.col("y")).alias("sy"),
        F.sum(wx * F.col("x")).alias("sxx"),
        F.sum(wx * F.col("y")).alias("sxy"),
        F.min("x").cast("double").alias("xmin"),
        F.max("x").cast("double").alias("xmax"),
    )
    den = F.col("sw") * F.col("sxx") - F.col("sx") * F.col("sx")
    num = F.col("sw") * F.col("sxy") - F.col("sx") * F.col("sy")
    slope = F.when(den > 0, num.cast("double") / den.cast("double"))
    fits = sums.select(
        "b",
        "xmin",
        "xmax",
        slope.alias("slope"),
        F.col("sw").cast("double").alias("sw"),
        ((F.col("sy").cast("double") - slope * F.col("sx").cast("double")) / F.col("sw").cast("double")).alias(
            "intercept"
        ),
    )
    # The replicate table has n_boot + 1 rows, so one window over all of it is small.
    everything = Window.partitionBy()

    def of_data(c: str) -> Column:
        return F.max(F.when(F.col("b") == 0, F.col(c))).over(everything)

    base = fits.select(
        "b",
        "slope",
        "intercept",
        of_data("xmin").alias("gx_min"),
        of_data("xmax").alias("gx_max"),
        of_data("slope").alias("b_slope"),
        of_data("intercept").alias("b_intercept"),
        of_data("sw").alias("n_points"),
    ).where(F.col("b_slope").isNotNull() & (F.col("n_points") >= 2))
    step = (F.col("gx_max") - F.col("gx_min")) / F.lit(grid - 1)
    at_grid = base.select("*", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("x_index"))
    at_grid = at_grid.withColumn(
        "x", F.when(F.col("x_index") == grid - 1, F.col("gx_max")).otherwise(F.col("gx_min") + step * F.col("x_index"))
    ).withColumn("value", F.col("intercept") + F.col("slope") * F.col("x"))
    tail = (1.0 - level) / 2.0
    band = (
        at_grid.where((F.col("b") > 0) & F.col("slope").isNotNull())
        .groupBy("x_index")
        .agg(
            F.first("x").alias("x"),
            F.first(F.col("b_intercept") + F.col("b_slope") * F.col("x")).alias("fit"),
            F.percentile("value", [tail, 1.0 - tail]).alias("q"),
        )
    )
    return band.select(
        F.col("x_index").cast("int").alias("x_index"),
        F.col("x").cast("double").alias("x"),
        F.col("fit").cast("double").alias("fit"),
        F.col("q")[0].cast("double").alias("lower"),
        F.col("q")[1].cast("double").alias("upper"),
    ).orderBy("x_index")


def territory_drivers(sales: DataFrame, territories: DataFrame) -> DataFrame:
    """Pearson r between territory sales and each of three territory attributes."""
    per_territory = (
        sales.where(F.col("territory_id").isNotNull())
        .groupBy("territory_id")
        .agg(F.sum(F.coalesce("sale_amount", F.lit(0))).alias("amount"))
    )
    terr = territories.join(per_territory, "territory_id", "left").select(
        F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("territory_sales"),
        F.col("total_population").cast("double").alias("total_population"),
        F.col("target_patient_population").cast("double").alias("target_patient_population"),
        F.col("potential_revenue").cast("double").alias("potential_revenue"),
    )
    long = terr.unpivot(
        "territory_sales",
        ["total_population", "target_patient_population", "potential_revenue"],
        "driver",
        "value",
    ).where(F.col("value").isNotNull())
    return long.groupBy("driver").agg(
        F.count(F.lit(1)).alias("n_points"),
        pearson("value", "territory_sales").alias("correlation"),
    )


def _pearson_sql(x: str, y: str) -> str:
    return (
        f"CASE WHEN stddev_samp({x}) * stddev_samp({y}) > 0 "
        f"THEN covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})) END"
    )


_POINTS = """
(WITH s AS (SELECT coalesce(hcp_id, 0) AS hcp_id, coalesce(sum(sale_amount), 0) AS total_sales
            FROM sales_data GROUP BY 1),
      i AS (SELECT hcp_id, count(*) AS n FROM hcp_interactions WHERE hcp_id IS NOT NULL GROUP BY 1)
 SELECT s.hcp_id, CAST(s.total_sales AS DOUBLE) AS y, CAST(coalesce(i.n, 0) AS DOUBLE) AS x
 FROM s LEFT JOIN i ON s.hcp_id = i.hcp_id
 WHERE coalesce(i.n, 0) > 0 AND s.total_sales > 0)
"""

ENGAGEMENT_CORRELATION_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_points, {_pearson_sql('x', 'y')} AS correlation FROM {_POINTS} p
"""

ENGAGEMENT_TREND_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_points,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept
FROM {_POINTS} p
"""

ENGAGEMENT_CORRELATION_BY_SPECIALTY_SQL = f"""
SELECT coalesce(h.specialty, '0') AS specialty, CAST(count(*) AS BIGINT) AS n_points,
       {_pearson_sql('p.x', 'p.y')} AS correlation
FROM {_POINTS} p LEFT JOIN hcps h ON p.hcp_id = h.hcp_id
GROUP BY 1
"""

TERRITORY_DRIVERS_SQL = """
WITH s AS (SELECT territory_id, sum(coalesce(sale_amount, 0)) AS amount FROM sales_data
           WHERE territory_id IS NOT NULL GROUP BY 1),
     t AS (SELECT CAST(coalesce(s.amount, 0) AS DOUBLE) AS y,
                  CAST(total_population AS DOUBLE) AS total_population,
                  CAST(target_patient_population AS DOUBLE) AS target_patient_population,
                  CAST(potential_revenue AS DOUBLE) AS potential_revenue
           FROM territories LEFT JOIN s ON territories.territory_id = s.territory_id),
     l AS (SELECT 'total_population' AS driver, total_population AS v, y FROM t
           UNION ALL SELECT 'target_patient_population', target_patient_population, y FROM t
           UNION ALL SELECT 'potential_revenue', potential_revenue, y FROM t)
SELECT driver, CAST(count(*) AS BIGINT) AS n_points,
       CASE WHEN stddev_samp(v) * stddev_samp(y) > 0
            THEN covar_samp(v, y) / (stddev_samp(v) * stddev_samp(y)) END AS correlation
FROM l WHERE v IS NOT NULL GROUP BY driver
"""
