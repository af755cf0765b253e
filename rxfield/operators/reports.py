"""Sales reports: monthly trend, area ranking, HCP engagement, representative performance.

Every report reads only the columns and tables it needs and aggregates the sales fact
to the grain of the dimension it joins (product, HCP, representative) *before* the
join, so the join input shrinks from one row per sale to one row per key. Money is
summed as decimals, so totals are exact and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxfield.functions.calendar import month_start
from rxfield.functions.nulls import text_or_zero
from rxfield.operators.enrich import ENRICHED_COLUMNS, ENRICHED_SALES_SQL, hcp_interaction_summary

TOTAL = "decimal(25,2)"


def money_sum(col: str | Column = "sale_amount") -> Column:
    """Exact decimal sum with NULL amounts as 0 (and 0 for no rows)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)


def key_or_zero(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(0).cast("bigint")).alias(col)


def monthly_sales_trend(sales: DataFrame) -> DataFrame:
    """Total sales per calendar month that has sales, in month order."""
    return (
        sales.where(F.col("sale_date").isNotNull())
        .groupBy(month_start("sale_date").alias("month"))
        .agg(money_sum().alias("total_sales"))
        .orderBy("month")
    )


def sales_by_area(sales: DataFrame, products: DataFrame, *extra_keys: str) -> DataFrame:
    """Sales pre-aggregated per product (and ``extra_keys``), labelled with the product's area.

    A null or unknown product, or a null area, gives the area '0'.
    """
    per_product = sales.groupBy("product_id", *extra_keys).agg(
        money_sum().alias("total_sales"), F.count(F.lit(1)).alias("n_sales")
    )
    return per_product.join(
        products.select("product_id", "therapeutic_area"), "product_id", "left"
    ).withColumn("therapeutic_area", text_or_zero("therapeutic_area"))


def therapeutic_area_ranking(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Total sales per therapeutic area as stored, ranked highest first."""
    totals = (
        sales_by_area(sales, products)
        .groupBy("therapeutic_area")
        .agg(F.sum("total_sales").cast(TOTAL).alias("total_sales"))
    )
    order = Window.orderBy(F.desc("total_sales"), F.asc("therapeutic_area"))
    return (
        totals.withColumn("sales_rank", F.row_number().over(order))
        .select("sales_rank", "therapeutic_area", "total_sales")
        .orderBy("sales_rank")
    )


def hcp_engagement_sales(sales: DataFrame, interactions: DataFrame) -> DataFrame:
    """Per HCP id of the sales (NULL as 0): total sales and interactions received."""
    per_hcp = sales.groupBy(key_or_zero("hcp_id")).agg(money_sum().alias("total_sales"))
    counts = hcp_interaction_summary(interactions).select("hcp_id", "total_interactions")
    return per_hcp.join(counts, "hcp_id", "left").select(
        "hcp_id",
        "total_sales",
        F.coalesce("total_interactions", F.lit(0).cast("bigint")).alias("total_interactions"),
    )


def engaged_hcps(engagement: DataFrame) -> DataFrame:
    """HCPs with interactions and positive total sales: the points of the engagement statistics."""
    return engagement.where((F.col("total_interactions") > 0) & (F.col("total_sales") > 0))


def rep_performance(sales: DataFrame, sales_reps: DataFrame) -> DataFrame:
    """Per known representative: total sales, distinct products and distinct HCPs sold to.

    NULL keys count as the value 0. The sales are aggregated to one row per
    representative before the inner join with the representatives drops unknown ids.
    """
    per_rep = sales.select(
        key_or_zero("sales_rep_id"), key_or_zero("product_id"), key_or_zero("hcp_id"), "sale_amount"
    ).groupBy("sales_rep_id").agg(
        money_sum().alias("total_sales"),
        F.countDistinct("product_id").alias("total_products_sold"),
        F.countDistinct("hcp_id").alias("total_hcps_engaged"),
    )
    return per_rep.join(sales_reps.select("sales_rep_id", "rep_name"), "sales_rep_id", "inner")


def top_reps(performance: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` representatives with the highest sales, ties to the smaller id."""
    order = [F.desc("total_sales"), F.asc("sales_rep_id")]
    top = performance.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rep_rank"),
        "sales_rep_id",
        "total_sales",
        "total_products_sold",
        "total_hcps_engaged",
        "rep_name",
    ).orderBy("rep_rank")


def preview_rows(enriched: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` enriched rows by sale id, then amount."""
    order = [F.asc("sale_id"), F.asc("sale_amount")]
    head = enriched.orderBy(*order).limit(n)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).alias("row_pos"), *ENRICHED_COLUMNS
    ).orderBy("row_pos")


def target_range(sales: DataFrame) -> DataFrame:
    """Smallest and largest sale amount (NULL as 0) over all rows, and the row count."""
    amount = F.coalesce(F.col("sale_amount"), F.lit(0).cast("decimal(15,2)"))
    return sales.agg(
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
        F.count(F.lit(1)).alias("n_rows"),
    )


MONTHLY_SALES_TREND_SQL = """
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month,
       CAST(coalesce(sum(sale_amount), 0) AS DECIMAL(25,2)) AS total_sales
FROM sales_data WHERE sale_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

THERAPEUTIC_AREA_RANKING_SQL = """
WITH a AS (
  SELECT coalesce(p.therapeutic_area, '0') AS therapeutic_area,
         CAST(coalesce(sum(s.sale_amount), 0) AS DECIMAL(25,2)) AS total_sales
  FROM sales_data s LEFT JOIN products p ON s.product_id = p.product_id GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, therapeutic_area) AS INTEGER) AS sales_rank,
       therapeutic_area, total_sales
FROM a ORDER BY sales_rank
"""

HCP_ENGAGEMENT_SALES_SQL = """
WITH s AS (SELECT coalesce(hcp_id, 0) AS hcp_id,
                  CAST(coalesce(sum(sale_amount), 0) AS DECIMAL(25,2)) AS total_sales
           FROM sales_data GROUP BY 1),
     i AS (SELECT hcp_id, count(*) AS n FROM hcp_interactions WHERE hcp_id IS NOT NULL GROUP BY 1)
SELECT s.hcp_id, s.total_sales, CAST(coalesce(i.n, 0) AS BIGINT) AS total_interactions
FROM s LEFT JOIN i ON s.hcp_id = i.hcp_id
"""

ENGAGED_HCPS_SQL = f"""
SELECT * FROM ({HCP_ENGAGEMENT_SALES_SQL}) e WHERE total_interactions > 0 AND total_sales > 0
"""

REP_PERFORMANCE_SQL = """
WITH g AS (
  SELECT coalesce(sales_rep_id, 0) AS sales_rep_id,
         CAST(coalesce(sum(sale_amount), 0) AS DECIMAL(25,2)) AS total_sales,
         CAST(count(DISTINCT coalesce(product_id, 0)) AS BIGINT) AS total_products_sold,
         CAST(count(DISTINCT coalesce(hcp_id, 0)) AS BIGINT) AS total_hcps_engaged
  FROM sales_data GROUP BY 1)
SELECT g.*, r.rep_name FROM g JOIN sales_reps r ON g.sales_rep_id = r.sales_rep_id
"""

TOP_REPS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, sales_rep_id) AS INTEGER) AS rep_rank,
       sales_rep_id, total_sales, total_products_sold, total_hcps_engaged, rep_name
FROM ({REP_PERFORMANCE_SQL}) rp
ORDER BY rep_rank LIMIT 5
"""

TARGET_RANGE_SQL = """
SELECT min(coalesce(sale_amount, 0)) AS min_amount, max(coalesce(sale_amount, 0)) AS max_amount,
       CAST(count(*) AS BIGINT) AS n_rows
FROM sales_data
"""

PREVIEW_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sale_id, sale_amount) AS INTEGER) AS row_pos, *
FROM ({ENRICHED_SALES_SQL}) e ORDER BY sale_id, sale_amount LIMIT 5
"""
