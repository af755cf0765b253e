"""The full run: each written output equals its standalone job, and the model outputs have fixed sizes."""

from __future__ import annotations

from rxfield.operators.keys import holdout_size
from rxfield.plans import analysis, insights, reporting
from tests.helpers import assert_same_rows


def test_full_run_outputs(spark, odd, tmp_path):
    out = str(tmp_path / "run")
    written = dict(analysis.run_analysis(spark, odd, out))
    n = spark.read.parquet(f"{odd}/sales_data.parquet").count()
    assert written["enriched_sales"] == n
    assert written["feature_importances"] == 14
    assert written["top_features"] == 10
    assert written["model_metrics"] == 1
    assert written["actual_vs_predicted"] == holdout_size(n)
    standalone = {
        "monthly_sales_trend": reporting.monthly_sales_trend,
        "therapeutic_area_ranking": reporting.therapeutic_area_ranking,
        "hcp_engagement_sales": reporting.hcp_engagement_sales,
        "engaged_hcps": reporting.engaged_hcps,
        "rep_performance": reporting.rep_performance,
        "top_reps": reporting.top_reps,
        "engagement_correlation": insights.engagement_correlation,
        "engagement_trend": insights.engagement_trend,
    }
    for name, job in standalone.items():
        got = spark.read.parquet(f"{out}/{name}")
        want = [tuple(r) for r in job(spark, odd).select(*got.columns).collect()]
        assert_same_rows(got, want)
