"""SQL statements of what each deterministic query returns, for DuckDB over the raw tables.

Each statement lives beside its query's code; this module only gathers them by query
name, for tests and for anyone checking a result with another engine. Queries whose
result is open (the forest, the hold-out membership, the bootstrap band) or that depend
on stored row order have no statement.
"""

from __future__ import annotations

from rxfield.operators import (
    allocation,
    conform,
    cube,
    engagement,
    enrich,
    insights,
    milestones,
    reports,
)
from rxfield.plans import cleaning
from rxfield.sources import tables


def oracle_queries() -> dict[str, str]:
    return {
        "enriched_sales": enrich.ENRICHED_SALES_SQL,
        "hcp_interaction_summary": enrich.HCP_INTERACTION_SUMMARY_SQL,
        "territory_patient_summary": enrich.TERRITORY_PATIENT_SUMMARY_SQL,
        "sale_calendar_features": enrich.SALE_CALENDAR_FEATURES_SQL,
        "monthly_sales_trend": reports.MONTHLY_SALES_TREND_SQL,
        "therapeutic_area_ranking": reports.THERAPEUTIC_AREA_RANKING_SQL,
        "hcp_engagement_sales": reports.HCP_ENGAGEMENT_SALES_SQL,
        "engaged_hcps": reports.ENGAGED_HCPS_SQL,
        "rep_performance": reports.REP_PERFORMANCE_SQL,
        "top_reps": reports.TOP_REPS_SQL,
        "preview_rows": reports.PREVIEW_ROWS_SQL,
        "target_range": reports.TARGET_RANGE_SQL,
        "engagement_correlation": engagement.ENGAGEMENT_CORRELATION_SQL,
        "engagement_trend": engagement.ENGAGEMENT_TREND_SQL,
        "engagement_correlation_by_specialty": engagement.ENGAGEMENT_CORRELATION_BY_SPECIALTY_SQL,
        "territory_drivers": engagement.TERRITORY_DRIVERS_SQL,
        "interaction_type_mix": insights.INTERACTION_TYPE_MIX_SQL,
        "rep_interaction_activity": insights.REP_INTERACTION_ACTIVITY_SQL,
        "engaged_hcps_without_sales": insights.ENGAGED_HCPS_WITHOUT_SALES_SQL,
        "hcp_territory_mismatch": insights.HCP_TERRITORY_MISMATCH_SQL,
        "territory_segment_mix": insights.TERRITORY_SEGMENT_MIX_SQL,
        "monthly_interaction_trend": insights.MONTHLY_INTERACTION_TREND_SQL,
        "territory_realignment": insights.TERRITORY_REALIGNMENT_SQL,
        "targeted_hcp_engagement": insights.TARGETED_HCP_ENGAGEMENT_SQL,
        "product_focus": insights.PRODUCT_FOCUS_SQL,
        "monthly_sales_by_area": insights.MONTHLY_SALES_BY_AREA_SQL,
        "specialty_sales": insights.SPECIALTY_SALES_SQL,
        "rep_region_sales": insights.REP_REGION_SALES_SQL,
        "sales_weekday_profile": insights.SALES_WEEKDAY_PROFILE_SQL,
        "sale_resend_audit": insights.SALE_RESEND_AUDIT_SQL,
        "rep_territory_coverage": insights.REP_TERRITORY_COVERAGE_SQL,
        "dashboard_cube": cube.DASHBOARD_CUBE_SQL,
        "rep_allocation": allocation.REP_ALLOCATION_SQL,
        "clean_load": cleaning.CLEAN_LOAD_SQL,
        "conformed_categories": conform.CONFORMED_CATEGORIES_SQL,
        "table_shapes": tables.TABLE_SHAPES_SQL,
        "typed_sales_scan": tables.TYPED_SALES_SCAN_SQL,
        "scan_or_empty": tables.SCAN_INTERACTIONS_SQL,
        "expand_milestones": milestones.EXPAND_MILESTONES_SQL,
        "journey_bottlenecks": milestones.JOURNEY_BOTTLENECKS_SQL,
    }
