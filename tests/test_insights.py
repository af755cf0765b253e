"""Further reports and engagement statistics against DuckDB SQL."""

from __future__ import annotations

import re

import pytest

from rxfield.operators import cube, engagement
from rxfield.plans import insights as jobs


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rep_reach_estimates_within_bounds(spark, request, which):
    from pyspark.sql import functions as F

    from rxfield.plans import reporting

    tables_dir = request.getfixturevalue(which)
    approx = jobs.rep_reach_approx(spark, tables_dir)
    exact = reporting.rep_performance(spark, tables_dir)
    joined = approx.join(exact, "sales_rep_id")
    assert joined.count() == exact.count() == approx.count()
    err_p = F.abs(F.col("approx_products") - F.col("total_products_sold")) / F.col("total_products_sold")
    err_h = F.abs(F.col("approx_hcps") - F.col("total_hcps_engaged")) / F.col("total_hcps_engaged")
    r = joined.agg(F.max(err_p), F.avg(err_p), F.max(err_h), F.avg(err_h)).first()
    assert r[0] <= 0.10 and r[2] <= 0.10 and r[1] <= 0.03 and r[3] <= 0.03
    assert joined.where(approx.total_sales != exact.total_sales).count() == 0


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cube_deals_its_rows_by_their_number(spark, sf001, monkeypatch):
    # 3,036 sales, 100 to a task, before they are multiplied by levels.
    monkeypatch.setattr(cube, "SALES_TOGETHER", 100)
    plan = plan_of(jobs.dashboard_cube(spark, sf001))
    assert re.search(r"hashpartitioning\(hcp_id#\w+, 31\)", plan)


def test_rep_reach_keeps_sketches_that_grow_with_their_group(spark, sf001):
    plan = plan_of(jobs.rep_reach_approx(spark, sf001))
    # Sketches in a plain HashAggregate take their full size for every representative.
    assert "ObjectHashAggregate" in plan and " HashAggregate" not in plan
