"""Report queries against DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from rxfield.operators import enrich, reports
from rxfield.plans import reporting
from tests.conftest import duck_for
from tests.helpers import assert_same_rows

CASES = [
    ("monthly_sales_trend", reports.MONTHLY_SALES_TREND_SQL, True),
    ("therapeutic_area_ranking", reports.THERAPEUTIC_AREA_RANKING_SQL, True),
    ("hcp_engagement_sales", reports.HCP_ENGAGEMENT_SALES_SQL, False),
    ("engaged_hcps", reports.ENGAGED_HCPS_SQL, False),
    ("rep_performance", reports.REP_PERFORMANCE_SQL, False),
    ("top_reps", reports.TOP_REPS_SQL, True),
    ("target_range", reports.TARGET_RANGE_SQL, False),
    ("hcp_interaction_summary", enrich.HCP_INTERACTION_SUMMARY_SQL, False),
    ("territory_patient_summary", enrich.TERRITORY_PATIENT_SUMMARY_SQL, False),
    ("sale_calendar_features", enrich.SALE_CALENDAR_FEATURES_SQL, False),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, request, which, name, sql, ordered):
    tables_dir = request.getfixturevalue(which)
    got = getattr(reporting, name)(spark, tables_dir)
    assert_same_rows(got, duck_for(tables_dir).execute(sql).fetchall(), ordered=ordered)


def test_enriched_matches_sql(spark, odd):
    got = reporting.enriched_sales(spark, odd)
    assert got.columns == enrich.ENRICHED_COLUMNS
    want = duck_for(odd).execute(enrich.ENRICHED_SALES_SQL).fetchall()
    assert_same_rows(got, want)


def test_enriched_keeps_rows_and_total(spark, odd):
    got = reporting.enriched_sales(spark, odd)
    want = duck_for(odd).execute(
        "SELECT count(*), coalesce(sum(sale_amount), 0) FROM sales_data"
    ).fetchone()
    row = got.selectExpr("count(*)", "sum(sale_amount)").first()
    assert (row[0], row[1]) == want
