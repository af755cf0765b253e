"""The bootstrap band against a brute-force bootstrap with exact draws with replacement."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxfield.operators import engagement


def _points(spark, n, seed):
    rng = np.random.default_rng(seed)
    x = rng.integers(1, 60, size=n)
    y = np.round(120.0 * x + rng.normal(0, 900, size=n) + 500, 2)
    rows = [(int(i + 1), float(round(yy, 2)), int(xx)) for i, (xx, yy) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "hcp_id bigint, total_sales double, total_interactions bigint")
    return df.withColumn("total_sales", F.col("total_sales").cast("decimal(25,2)")), x.astype(float), y


def _exact_percentiles(x, y, grid, reps=20000, seed=1):
    rng = np.random.default_rng(seed)
    n = len(x)
    idx = rng.integers(0, n, size=(reps, n))
    xs, ys = x[idx], y[idx]
    xm, ym = xs.mean(axis=1, keepdims=True), ys.mean(axis=1, keepdims=True)
    sxx = ((xs - xm) ** 2).sum(axis=1)
    ok = sxx > 0
    slope = ((xs - xm) * (ys - ym)).sum(axis=1)[ok] / sxx[ok]
    icpt = ym[ok, 0] - slope * xm[ok, 0]
    values = icpt[:, None] + slope[:, None] * grid[None, :]
    return {q: np.percentile(values, q, axis=0) for q in (1, 5, 95, 99)}


@pytest.mark.parametrize("n,seed", [(40, 3), (300, 5)])
def test_band_within_exact_bootstrap_percentiles(spark, n, seed):
    df, x, y = _points(spark, n, seed)
    band = engagement.engagement_trend_band(df).orderBy("x_index").collect()
    assert [r["x_index"] for r in band] == list(range(100))
    grid = np.array([r["x"] for r in band])
    assert grid[0] == x.min() and grid[-1] == x.max()
    q = _exact_percentiles(x, y, grid)
    slope, icpt = np.polyfit(x, y, 1)
    for i, r in enumerate(band):
        assert r["fit"] == pytest.approx(icpt + slope * r["x"], rel=1e-9, abs=1e-6)
        assert q[1][i] <= r["lower"] <= q[5][i]
        assert q[95][i] <= r["upper"] <= q[99][i]
        assert r["lower"] <= r["fit"] <= r["upper"]


def test_band_repeats_and_ignores_partitioning(spark):
    df, _, _ = _points(spark, 80, 11)
    a = engagement.engagement_trend_band(df.repartition(1)).collect()
    b = engagement.engagement_trend_band(df.repartition(6)).collect()
    assert a == b


def test_band_empty_for_degenerate_points(spark):
    one = spark.createDataFrame([(1, 10.0, 3)], "hcp_id bigint, total_sales double, total_interactions bigint")
    assert engagement.engagement_trend_band(one).count() == 0
    flat = spark.createDataFrame(
        [(i, float(i), 4) for i in range(1, 6)], "hcp_id bigint, total_sales double, total_interactions bigint"
    )
    assert engagement.engagement_trend_band(flat).count() == 0


def test_statistics_fixture(spark):
    pts = spark.createDataFrame(
        [(1, 300.0, 3), (2, 400.0, 2), (3, 50.0, 1)], "hcp_id bigint, total_sales double, total_interactions bigint"
    )
    c = engagement.engagement_correlation(pts).first()
    assert c["n_points"] == 3 and c["correlation"] == pytest.approx(0.693375, abs=1e-6)
    t = engagement.engagement_trend(pts).first()
    assert t["slope"] == pytest.approx(125.0) and t["intercept"] == pytest.approx(0.0, abs=1e-9)
    flat = spark.createDataFrame([(1, 1.0, 2), (2, 5.0, 2)], "hcp_id bigint, total_sales double, total_interactions bigint")
    assert engagement.engagement_correlation(flat).first()["correlation"] is None
    assert engagement.engagement_trend(flat).first()["slope"] is None


def test_band_on_the_tables_within_exact_bootstrap(spark, sf001):
    from rxfield.plans import insights

    band = insights.engagement_trend_band(spark, sf001).orderBy("x_index").collect()
    pts = insights._points(insights.SalesTables(spark, sf001)).collect()
    x = np.array([float(r["total_interactions"]) for r in pts])
    y = np.array([float(r["total_sales"]) for r in pts])
    grid = np.array([r["x"] for r in band])
    q = _exact_percentiles(x, y, grid)
    for i, r in enumerate(band):
        assert q[1][i] <= r["lower"] <= q[5][i]
        assert q[95][i] <= r["upper"] <= q[99][i]
