"""The dashboard's cube: sales at every level of detail over four dimensions."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxfield.functions.calendar import month_start
from rxfield.functions.nulls import text_or_zero

DIMENSIONS = ["month", "therapeutic_area", "geographic_area", "specialty"]


#: Sales that one task multiplies by levels, so its memory stays the same however many there are.
SALES_TOGETHER = 100_000


def dashboard_cube(sales: DataFrame, products: DataFrame, territories: DataFrame, hcps: DataFrame) -> DataFrame:
    """Sales, rows and distinct HCPs by month, areas and specialty, with all sixteen levels of subtotals.

    NULL in a column means all its values together; a missing value is the text '0', and
    sales without a date only count where all months are taken together.

    Sales are reduced to one row for each HCP, month and areas, and an HCP's rows meet in
    one task before they are multiplied by levels, so none of those rows is shuffled. As an
    HCP has one specialty, the eight levels over the other columns count each HCP once, and
    adding up their specialties gives the other eight.
    """
    base = {"month": "date", "therapeutic_area": "string", "geographic_area": "string"}
    tasks = max(1, -(-sales.count() // SALES_TOGETHER))
    by_hcp = (
        sales.join(products.select("product_id", "therapeutic_area"), "product_id", "left")
        .join(territories.select("territory_id", "geographic_area"), "territory_id", "left")
        .select(
            month_start("sale_date").alias("month"),
            text_or_zero("therapeutic_area").alias("therapeutic_area"),
            text_or_zero("geographic_area").alias("geographic_area"),
            F.coalesce("hcp_id", F.lit(0)).alias("hcp_id"),
            "sale_amount",
        )
        .repartition(tasks, *base, "hcp_id")
        .groupBy(*base, "hcp_id")
        .agg(F.sum("sale_amount").alias("total"), F.count(F.lit(1)).alias("n_sales"))
        .repartition(tasks, "hcp_id")
        .join(hcps.select("hcp_id", "specialty"), "hcp_id", "left")
        .withColumn("specialty", text_or_zero("specialty"))
    )
    levels = [
        F.struct(
            F.lit(i).alias("level"),
            F.lit("month" not in kept).alias("all_months"),
            *[(F.col(c) if c in kept else F.lit(None).cast(kind)).alias(c) for c, kind in base.items()],
        )
        for i, kept in enumerate(kept for n in range(4) for kept in combinations(base, n))
    ]
    each_hcp = (
        by_hcp.select("hcp_id", "specialty", "total", "n_sales", F.explode(F.array(*levels)).alias("at"))
        .select("hcp_id", "specialty", "total", "n_sales", "at.*")
        .where("all_months or month is not null")
        .groupBy("hcp_id", "specialty", "level", *base)
        .agg(F.sum("total").alias("total"), F.sum("n_sales").alias("n_sales"))
    )
    fixed = ["level", *base]
    return (
        each_hcp.groupingSets([[*fixed, "specialty"], fixed], *fixed, "specialty")
        .agg(
            F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(25,2)").alias("total_sales"),
            F.sum("n_sales").alias("n_sales"),
            F.count(F.lit(1)).alias("n_hcps"),
        )
        .select(*DIMENSIONS, "total_sales", "n_sales", "n_hcps")
    )


DASHBOARD_CUBE_SQL = """
WITH s AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, coalesce(therapeutic_area, '0') AS therapeutic_area,
         coalesce(geographic_area, '0') AS geographic_area, coalesce(specialty, '0') AS specialty,
         coalesce(s.hcp_id, 0) AS hcp_id, coalesce(sale_amount, 0) AS sale_amount
  FROM sales_data s LEFT JOIN products p ON p.product_id = s.product_id
  LEFT JOIN territories t ON t.territory_id = s.territory_id LEFT JOIN hcps h ON h.hcp_id = s.hcp_id)
SELECT month, therapeutic_area, geographic_area, specialty, CAST(sum(sale_amount) AS DECIMAL(25,2)) AS total_sales,
       count(*) AS n_sales, count(DISTINCT hcp_id) AS n_hcps
FROM s GROUP BY CUBE (month, therapeutic_area, geographic_area, specialty)
HAVING (grouping(month) = 1 OR month IS NOT NULL) AND count(*) > 0
"""
