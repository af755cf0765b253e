"""Properties: totals add up across reports, and results do not depend on how files are split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rxfield.plans import insights, quality, reporting
from rxfield.schemas import TABLES
from rxfield.sources.tables import read_table
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def split_copy(spark, odd, tmp_path_factory):
    """The odd tables rewritten as seven files each, rows shuffled between files."""
    folder = tmp_path_factory.mktemp("split")
    for t in TABLES:
        df = read_table(spark, odd, t.name)
        df.repartition(7).write.parquet(str(folder / f"{t.name}.parquet"))
    return str(folder)


def test_report_totals_add_up(spark, odd):
    total = spark.read.parquet(f"{odd}/sales_data.parquet").agg(F.coalesce(F.sum("sale_amount"), F.lit(0))).first()[0]
    undated = (
        spark.read.parquet(f"{odd}/sales_data.parquet").where("sale_date IS NULL")
        .agg(F.coalesce(F.sum("sale_amount"), F.lit(0))).first()[0]
    )
    months = reporting.monthly_sales_trend(spark, odd).agg(F.sum("total_sales")).first()[0]
    areas = reporting.therapeutic_area_ranking(spark, odd).agg(F.sum("total_sales")).first()[0]
    hcps = reporting.hcp_engagement_sales(spark, odd).agg(F.sum("total_sales")).first()[0]
    specialties = insights.specialty_sales(spark, odd).agg(F.sum("total_sales")).first()[0]
    regions = insights.rep_region_sales(spark, odd).agg(F.sum("total_sales")).first()[0]
    assert months + undated == total
    assert areas == hcps == specialties == regions == total
    by_area = insights.monthly_sales_by_area(spark, odd).groupBy("month").agg(F.sum("total_sales").alias("s"))
    trend = reporting.monthly_sales_trend(spark, odd)
    assert by_area.join(trend, "month").where("s <> total_sales").count() == 0


JOBS = [
    reporting.monthly_sales_trend,
    reporting.therapeutic_area_ranking,
    reporting.hcp_engagement_sales,
    reporting.rep_performance,
    reporting.top_reps,
    reporting.preview_rows,
    insights.engagement_correlation,
    insights.engagement_trend_band,
    insights.rep_interaction_activity,
    insights.targeted_hcp_engagement,
    insights.product_focus,
    quality.validation_report,
    quality.foreign_key_check,
    quality.expand_milestones,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_for_any_file_split(spark, odd, split_copy, job):
    want = [tuple(r) for r in job(spark, odd).collect()]
    assert_same_rows(job(spark, split_copy), want, digits=9)


def test_enriched_total_and_rows_kept(spark, odd, split_copy):
    a = reporting.enriched_sales(spark, odd).agg(F.count(F.lit(1)), F.sum("sale_amount")).first()
    b = reporting.enriched_sales(spark, split_copy).agg(F.count(F.lit(1)), F.sum("sale_amount")).first()
    assert tuple(a) == tuple(b)
