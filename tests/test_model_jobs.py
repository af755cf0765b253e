"""The model jobs on the tables: sizes, ranges and metrics recomputed by brute force."""

from __future__ import annotations

import math

import pytest
from rxfield.operators.keys import holdout_size
from rxfield.plans import modelling, reporting


@pytest.fixture(scope="module")
def n_sales(spark, sf001):
    return spark.read.parquet(f"{sf001}/sales_data.parquet").count()


def test_split_and_predictions(spark, sf001, n_sales):
    split = modelling.train_test_split(spark, sf001)
    assert split.count() == n_sales and split.where("is_test").count() == holdout_size(n_sales)
    preds = modelling.forest_predictions(spark, sf001).collect()
    assert len(preds) == holdout_size(n_sales)
    run = modelling.forest_run(spark, sf001)
    labels = [r["label"] for r in run.split.where("NOT is_test").select("label").collect()]
    assert all(min(labels) <= r["predicted"] <= max(labels) for r in preds)


def test_metrics_recomputed(spark, sf001, n_sales):
    preds = [(r["actual"], r["predicted"]) for r in modelling.forest_predictions(spark, sf001).collect()]
    n = len(preds)
    mse = sum((a - p) ** 2 for a, p in preds) / n
    mean = sum(a for a, _ in preds) / n
    sst = sum((a - mean) ** 2 for a, _ in preds)
    m = modelling.model_metrics(spark, sf001).first()
    assert m["n_test"] == n
    assert m["mse"] == pytest.approx(mse, rel=1e-9)
    assert m["rmse"] == pytest.approx(math.sqrt(mse), rel=1e-9)
    assert m["r2"] == pytest.approx(1 - n * mse / sst, rel=1e-9)
    s = modelling.sale_amount_model(spark, sf001).first()
    assert s["train_rows"] + s["test_rows"] == n_sales and s["test_rows"] == holdout_size(n_sales)
    assert s["mse"] == pytest.approx(mse, rel=1e-9) and s["r2"] <= 1


def test_actual_vs_predicted_and_fit_summary(spark, sf001, n_sales):
    avp = modelling.actual_vs_predicted(spark, sf001)
    lo, hi, _ = reporting.target_range(spark, sf001).first()
    rows = avp.collect()
    assert len(rows) == holdout_size(n_sales)
    assert {(r["min_amount"], r["max_amount"]) for r in rows} == {(float(lo), float(hi))}
    fit = modelling.forest_fit(spark, sf001).first()
    assert fit["num_trees"] == 100 and fit["num_features"] == 14 and fit["seed"] == 42
    assert fit["feature_subset_strategy"] == "all"
