"""A hand-checked seven-sale fixture: the null, tie and calendar rules, value by value.

All rows here are invented for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rxfield.plans import insights, modelling, quality, reporting
from rxfield.schemas import SPECS

D = dt.date
ROWS = {
    "products": [(1, "Alpha Drug", "Oncology", D(2020, 1, 1)), (2, "Beta Drug", "Cardiology", D(2021, 6, 15)),
                 (3, "Gamma Drug", None, None)],
    "territories": [(1, "T1", "North", 100000, 5000, Decimal("500000.00")),
                    (2, "T2", "South", 200000, 8000, Decimal("900000.50")), (3, "T3", None, None, None, None)],
    "sales_reps": [(1, "Rep A", "North"), (2, "Rep B", "South"), (3, "Rep C", None), (4, "Rep D", "East")],
    "hcps": [(1, "H1", "Oncologist", "City", "State", 2), (2, "H2", "Cardiologist", "City", "State", 2),
             (3, "H3", None, None, None, None), (4, "H4", "Oncologist", "City", "State", 1),
             (5, "H5", "Neurologist", "City", "State", 1), (6, "H6", "Dermatologist", "City", "State", 3)],
    "sales_data": [(1, 1, 1, 1, 1, Decimal("100.00"), D(2023, 1, 1)), (2, 2, 1, 1, 1, Decimal("200.00"), D(2023, 1, 2)),
                   (3, 1, 2, 2, 2, Decimal("400.00"), D(2023, 3, 31)), (4, 3, 2, 3, 3, Decimal("50.00"), D(2023, 4, 1)),
                   (5, None, 1, None, None, Decimal("150.00"), D(2024, 2, 29)),
                   (6, 2, None, 2, 4, Decimal("500.00"), D(2024, 12, 31)),
                   (7, 1, 3, 1, 5, Decimal("-25.50"), D(2024, 12, 31))],
    "hcp_interactions": [(1, 1, 1, D(2023, 1, 1), "Visit", 10), (2, 1, 1, D(2023, 6, 1), "Email", None),
                         (3, 1, 2, D(2024, 6, 1), "Call", 20), (4, 2, 2, D(2023, 2, 1), "Visit", 30),
                         (5, 2, 2, D(2023, 2, 2), "Webinar", 45), (6, 3, 1, D(2023, 2, 3), "Email", None),
                         (7, 5, 3, D(2023, 2, 4), "Call", 5), (8, 6, 4, D(2023, 2, 5), "Visit", 60),
                         (9, None, 1, D(2023, 2, 6), "Call", 15)],
    "patient_segments": [(1, 1, "Diabetes", "Early", 100, Decimal("1000.00")),
                         (2, 1, "Oncology", "Advanced", 300, Decimal("2000.00")),
                         (3, 2, "Migraine", "Early", None, Decimal("500.25")),
                         (4, None, None, "Moderate", 50, Decimal("700.00"))],
    "journey_milestones": [(1, "Diagnosis to First Rx", 30, Decimal("1.10"))],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("fixture")
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, SPECS[name].schema).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_enriched(spark, tables):
    e = reporting.enriched_sales(spark, tables)
    assert len(e.columns) == 30
    assert e.count() == 7
    assert e.agg(F.sum("sale_amount")).first()[0] == Decimal("1374.50")
    assert [r[0] for r in rows(e.select("sale_day_of_week", "sale_id"), "sale_id")] == [6, 0, 4, 5, 3, 1, 1]
    five = e.where("sale_id = 5").first()
    assert (five["product_id"], five["hcp_id"], five["territory_id"], five["therapeutic_area"]) == (0, 0, 0, "0")
    assert five["total_interactions"] == 0 and five["launch_date"] is None


def test_summaries(spark, tables):
    assert rows(reporting.hcp_interaction_summary(spark, tables), "hcp_id") == [
        (1, 3, 15.0), (2, 2, 37.5), (3, 1, None), (5, 1, 5.0), (6, 1, 60.0)]
    assert rows(reporting.territory_patient_summary(spark, tables), "territory_id") == [
        (1, 400, 1500.0), (2, 0, 500.25)]


def test_reports(spark, tables):
    assert rows(reporting.monthly_sales_trend(spark, tables)) == [
        (D(2023, 1, 1), Decimal("300.00")), (D(2023, 3, 1), Decimal("400.00")), (D(2023, 4, 1), Decimal("50.00")),
        (D(2024, 2, 1), Decimal("150.00")), (D(2024, 12, 1), Decimal("474.50"))]
    assert rows(reporting.therapeutic_area_ranking(spark, tables)) == [
        (1, "Cardiology", Decimal("700.00")), (2, "Oncology", Decimal("474.50")), (3, "0", Decimal("200.00"))]
    assert rows(reporting.hcp_engagement_sales(spark, tables), "hcp_id") == [
        (0, Decimal("150.00"), 0), (1, Decimal("300.00"), 3), (2, Decimal("400.00"), 2), (3, Decimal("50.00"), 1),
        (4, Decimal("500.00"), 0), (5, Decimal("-25.50"), 1)]
    assert [r[0] for r in rows(reporting.engaged_hcps(spark, tables), "hcp_id")] == [1, 2, 3]
    assert rows(reporting.top_reps(spark, tables)) == [
        (1, 1, Decimal("450.00"), 3, 2, "Rep A"), (2, 2, Decimal("450.00"), 2, 2, "Rep B"),
        (3, 3, Decimal("-25.50"), 1, 1, "Rep C")]
    assert rows(reporting.target_range(spark, tables)) == [(Decimal("-25.50"), Decimal("500.00"), 7)]


def test_statistics(spark, tables):
    c = insights.engagement_correlation(spark, tables).first()
    assert c["n_points"] == 3 and c["correlation"] == pytest.approx(0.693375, abs=1e-6)
    t = insights.engagement_trend(spark, tables).first()
    assert t["slope"] == pytest.approx(125.0) and t["intercept"] == pytest.approx(0.0, abs=1e-9)


def test_codes_split_and_milestones(spark, tables):
    codes = rows(modelling.category_codes(spark, tables).where("column_name = 'specialty'"), "code")
    assert [(v, c) for _, v, c in codes] == [("0", 0), ("Cardiologist", 1), ("Neurologist", 2), ("Oncologist", 3)]
    split = modelling.train_test_split(spark, tables)
    assert split.where("is_test").count() == 2 and split.count() == 7
    counts = rows(quality.expand_milestones(spark, tables).groupBy("patient_segment_id").count(), "patient_segment_id")
    assert [n for _, n in counts] == [3, 3, 2, 2]
