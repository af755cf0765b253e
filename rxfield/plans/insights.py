"""Jobs for the further reports and the engagement statistics, as (session, tables folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxfield.operators import allocation, cube, engagement, insights, reports, timeline
from rxfield.sources.tables import SalesTables


def _points(t: SalesTables) -> DataFrame:
    return reports.engaged_hcps(reports.hcp_engagement_sales(t.sales, t.interactions))


def engagement_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.engagement_correlation(_points(SalesTables(spark, tables_dir)))


def engagement_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.engagement_trend(_points(SalesTables(spark, tables_dir)))


def engagement_trend_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.engagement_trend_band(_points(SalesTables(spark, tables_dir)))


def engagement_correlation_by_specialty(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return engagement.engagement_correlation_by_specialty(_points(t), t.hcps)


def territory_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return engagement.territory_drivers(t.sales, t.territories)


def interaction_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.interaction_type_mix(SalesTables(spark, tables_dir).interactions)


def rep_interaction_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return insights.rep_interaction_activity(t.interactions, t.sales)


def engaged_hcps_without_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return insights.engaged_hcps_without_sales(t.hcps, t.interactions, t.sales)


def hcp_territory_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return insights.hcp_territory_mismatch(t.sales, t.hcps)


def territory_segment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.territory_segment_mix(SalesTables(spark, tables_dir).segments)


def monthly_interaction_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.monthly_interaction_trend(SalesTables(spark, tables_dir).interactions)


def territory_realignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return insights.territory_realignment(t.territories, t.sales)


def targeted_hcp_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return insights.targeted_hcp_engagement(t.hcps, t.interactions, t.sales)


def product_focus(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return insights.product_focus(t.sales, t.products)


def monthly_sales_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return insights.monthly_sales_by_area(t.sales, t.products)


def specialty_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return insights.specialty_sales(t.sales, t.hcps)


def rep_region_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return insights.rep_region_sales(t.sales, t.sales_reps)


def rep_reach_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return insights.rep_reach_approx(t.sales, t.sales_reps)


def sales_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.sales_weekday_profile(SalesTables(spark, tables_dir).sales)


def sale_resend_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.sale_resend_audit(SalesTables(spark, tables_dir).sales)


def rep_territory_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return insights.rep_territory_coverage(t.sales, t.sales_reps, t.territories)


def engagement_before_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return timeline.engagement_before_sale(t.sales, t.interactions)


def contact_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return timeline.contact_attribution(t.sales, t.interactions)


def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return cube.dashboard_cube(t.sales, t.products, t.territories, t.hcps)


def rep_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return allocation.rep_allocation(t.territories, t.sales_reps, t.sales)
