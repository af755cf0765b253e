"""Report jobs: each takes a session and the folder of raw tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls. They read only the tables a
report needs, with their declared schema, and leave the plan lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxfield.operators import enrich, reports
from rxfield.session import new_run_dir
from rxfield.sources.tables import SalesTables


def enriched(t: SalesTables) -> DataFrame:
    return enrich.enrich_sales(
        t.sales, t.products, t.sales_reps, t.territories, t.hcps, t.interactions, t.segments
    )


def enriched_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the enriched sales table, writes it, and returns the written table."""
    out = f"{new_run_dir(spark, 'enriched_sales')}/enriched_sales"
    enriched(SalesTables(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def hcp_interaction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.hcp_interaction_summary(SalesTables(spark, tables_dir).interactions)


def territory_patient_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.territory_patient_summary(SalesTables(spark, tables_dir).segments)


def sale_calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.sale_calendar_features(SalesTables(spark, tables_dir).sales)


def monthly_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_sales_trend(SalesTables(spark, tables_dir).sales)


def therapeutic_area_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return reports.therapeutic_area_ranking(t.sales, t.products)


def hcp_engagement_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return reports.hcp_engagement_sales(t.sales, t.interactions)


def engaged_hcps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.engaged_hcps(hcp_engagement_sales(spark, tables_dir))


def rep_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return reports.rep_performance(t.sales, t.sales_reps)


def top_reps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_reps(rep_performance(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first enriched rows by sale id and amount.

    The first ``n`` sales are fetched before enriching (a per-task top-n, then a merge).
    Their few keys then filter every other table in its scan, so the preview reads the
    sales once and never enriches the whole table.
    """
    t = SalesTables(spark, tables_dir)
    amount = F.coalesce(F.col("sale_amount"), F.lit(0).cast("decimal(15,2)"))
    first = t.sales.orderBy(F.col("sale_id"), amount).limit(n).collect()

    def of_first(table: DataFrame, key: str) -> DataFrame:
        return table.where(F.col(key).isin([r[key] for r in first if r[key] is not None]))

    wide = enrich.enrich_sales(
        spark.createDataFrame(first, t.sales.schema),
        of_first(t.products, "product_id"),
        of_first(t.sales_reps, "sales_rep_id"),
        of_first(t.territories, "territory_id"),
        of_first(t.hcps, "hcp_id"),
        of_first(t.interactions, "hcp_id"),
        of_first(t.segments, "territory_id"),
    )
    return reports.preview_rows(wide, n)


def target_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.target_range(SalesTables(spark, tables_dir).sales)
