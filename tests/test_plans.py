"""Plan shape of the lazy jobs: no Python UDFs, no cartesian products, pruned scans."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from rxfield.plans import insights, reporting


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_sales_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(reporting.monthly_sales_trend(spark, sf001))
    assert "ReadSchema: struct<sale_amount:decimal(15,2),sale_date:date>" in text
    assert "PushedFilters: [IsNotNull(sale_date)]" in text


def test_top_k_per_group_limits_before_the_shuffle(spark, sf001):
    text = plan_text(insights.targeted_hcp_engagement(spark, sf001))
    assert text.count("WindowGroupLimit") >= 2


def test_enrichment_splits_a_hot_hcp(spark):
    """A third of the sales on one HCP: the fact join on hcp_id is split into several tasks."""
    from pyspark.sql import functions as F

    from rxfield.operators.enrich import enrich_sales
    from rxfield.sources.tables import SalesTables

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        t = SalesTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
        hot = t.sales.withColumn("hcp_id", F.when(F.col("sale_id") % 3 == 0, F.lit(200000)).otherwise(F.col("hcp_id")))
        df = enrich_sales(hot, t.products, t.sales_reps, t.territories, t.hcps, t.interactions, t.segments)
        df.foreachPartition(lambda rows: None)
        text = plan_text(df)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "isFinalPlan=true" in text
    assert "SortMergeJoin(skew=true) LeftOuter" in text
