"""Further field-sales reports: interaction activity, territory and specialty views, targeting.

Same plan rules as the core reports: facts are aggregated to the grain of the key they
join on before the join, distinct counts run on pre-aggregated pairs, and rankings
within a group use a window whose ``row_number() <= k`` filter Spark applies as a
per-group limit before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxfield.functions.calendar import month_start
from rxfield.functions.nulls import text_or_zero
from rxfield.operators.enrich import hcp_interaction_summary
from rxfield.operators.reports import TOTAL, key_or_zero, money_sum, sales_by_area, therapeutic_area_ranking


def interaction_type_mix(interactions: DataFrame) -> DataFrame:
    """Per interaction type as stored: interactions, distinct HCPs and mean known duration."""
    return interactions.groupBy("interaction_type").agg(
        F.count(F.lit(1)).alias("n_interactions"),
        F.countDistinct("hcp_id").alias("n_hcps"),
        F.avg("duration_minutes").cast("double").alias("avg_duration_minutes"),
    )


def rep_interaction_activity(interactions: DataFrame, sales: DataFrame) -> DataFrame:
    """Per representative: interactions, HCPs contacted, HCPs sold to, and HCPs in both.

    Both facts are reduced to distinct (representative, HCP) pairs, unioned and grouped
    once, which avoids a full outer join on keys that may be NULL.
    """
    contacted = (
        interactions.where(F.col("sales_rep_id").isNotNull())
        .groupBy("sales_rep_id", "hcp_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("sales_rep_id", "hcp_id", "n", F.lit(1).alias("ci"), F.lit(0).alias("cs"))
    )
    sold = (
        sales.where(F.col("sales_rep_id").isNotNull())
        .select("sales_rep_id", "hcp_id")
        .distinct()
        .select("sales_rep_id", "hcp_id", F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("ci"), F.lit(1).alias("cs"))
    )
    pairs = (
        contacted.unionByName(sold)
        .groupBy("sales_rep_id", "hcp_id")
        .agg(F.sum("n").alias("n"), F.max("ci").alias("ci"), F.max("cs").alias("cs"))
    )
    known = F.col("hcp_id").isNotNull()
    return pairs.groupBy("sales_rep_id").agg(
        F.sum("n").cast("bigint").alias("n_interactions"),
        F.count_if(known & (F.col("ci") == 1)).alias("n_hcps_contacted"),
        F.count_if(known & (F.col("cs") == 1)).alias("n_hcps_sold"),
        F.count_if(known & (F.col("ci") == 1) & (F.col("cs") == 1)).alias("n_hcps_both"),
    )


def engaged_hcps_without_sales(hcps: DataFrame, interactions: DataFrame, sales: DataFrame) -> DataFrame:
    """HCPs with interactions but no sale, with their interaction count and last contact."""
    contacted = (
        interactions.where(F.col("hcp_id").isNotNull())
        .groupBy("hcp_id")
        .agg(
            F.count(F.lit(1)).alias("total_interactions"),
            F.max("interaction_date").alias("last_interaction_date"),
        )
    )
    buyers = sales.where(F.col("hcp_id").isNotNull()).select("hcp_id").distinct()
    return (
        hcps.select("hcp_id", "hcp_name", "specialty")
        .join(contacted, "hcp_id", "inner")
        .join(buyers, "hcp_id", "left_anti")
    )


def hcp_territory_mismatch(sales: DataFrame, hcps: DataFrame) -> DataFrame:
    """Per HCP home territory: sales booked to another territory, by count and amount."""
    per_pair = (
        sales.where(F.col("territory_id").isNotNull() & F.col("hcp_id").isNotNull())
        .groupBy("hcp_id", "territory_id")
        .agg(F.count(F.lit(1)).alias("n"), money_sum().alias("amount"))
    )
    homes = hcps.where(F.col("primary_territory_id").isNotNull()).select("hcp_id", "primary_territory_id")
    outside = F.col("territory_id") != F.col("primary_territory_id")
    return (
        per_pair.join(homes, "hcp_id", "inner")
        .groupBy("primary_territory_id")
        .agg(
            F.sum("n").alias("n_sales"),
            F.sum(F.when(outside, F.col("n")).otherwise(0)).alias("n_outside"),
            F.coalesce(F.sum(F.when(outside, F.col("amount"))), F.lit(0)).cast(TOTAL).alias("amount_outside"),
        )
        .withColumn("share_outside", F.col("n_outside").cast("double") / F.col("n_sales"))
    )


def territory_segment_mix(segments: DataFrame) -> DataFrame:
    """Per territory and disease area: segments, patients and the area's patient share."""
    mix = (
        segments.where(F.col("territory_id").isNotNull())
        .groupBy("territory_id", "disease_area")
        .agg(
            F.count(F.lit(1)).alias("n_segments"),
            F.coalesce(F.sum("patient_count"), F.lit(0)).cast("bigint").alias("total_patients"),
        )
    )
    in_territory = F.sum("total_patients").over(Window.partitionBy("territory_id"))
    return mix.withColumn(
        "patient_share", F.when(in_territory != 0, F.col("total_patients") / in_territory)
    )


def monthly_interaction_trend(interactions: DataFrame) -> DataFrame:
    """Interactions per month, with distinct HCPs and representatives active."""
    return (
        interactions.where(F.col("interaction_date").isNotNull())
        .groupBy(month_start("interaction_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_interactions"),
            F.countDistinct("hcp_id").alias("n_hcps"),
            F.countDistinct("sales_rep_id").alias("n_reps"),
        )
        .orderBy("month")
    )


def territory_totals(sales: DataFrame) -> DataFrame:
    return (
        sales.where(F.col("territory_id").isNotNull())
        .groupBy("territory_id")
        .agg(money_sum().alias("total_sales"))
    )


def territory_realignment(territories: DataFrame, sales: DataFrame) -> DataFrame:
    """Territories ranked by potential revenue less actual sales."""
    t = territories.select(
        "territory_id", "territory_name", "potential_revenue", "target_patient_population"
    ).join(territory_totals(sales), "territory_id", "left")
    t = t.withColumn("total_sales", F.coalesce("total_sales", F.lit(0)).cast(TOTAL)).withColumn(
        "revenue_gap", (F.col("potential_revenue") - F.col("total_sales")).cast("decimal(26,2)")
    )
    order = Window.orderBy(F.col("revenue_gap").desc_nulls_last(), F.asc("territory_id"))
    return t.withColumn(
        "gap_rank", F.when(F.col("revenue_gap").isNotNull(), F.row_number().over(order))
    ).select(
        "territory_id",
        "territory_name",
        "potential_revenue",
        "target_patient_population",
        "total_sales",
        "revenue_gap",
        "gap_rank",
    )


def targeted_hcp_engagement(hcps: DataFrame, interactions: DataFrame, sales: DataFrame, k: int = 10) -> DataFrame:
    """Per territory, the ``k`` HCPs with the most interactions, with their sales."""
    counts = hcp_interaction_summary(interactions).select("hcp_id", "total_interactions")
    candidates = hcps.where(F.col("primary_territory_id").isNotNull()).select(
        "hcp_id", "primary_territory_id"
    ).join(counts, "hcp_id", "inner")
    order = Window.partitionBy("primary_territory_id").orderBy(
        F.desc("total_interactions"), F.asc("hcp_id")
    )
    top = candidates.withColumn("hcp_rank", F.row_number().over(order)).where(F.col("hcp_rank") <= k)
    per_hcp = sales.where(F.col("hcp_id").isNotNull()).groupBy("hcp_id").agg(money_sum().alias("total_sales"))
    return top.join(per_hcp, "hcp_id", "left").select(
        "primary_territory_id",
        "hcp_rank",
        "hcp_id",
        "total_interactions",
        F.coalesce("total_sales", F.lit(0)).cast(TOTAL).alias("total_sales"),
    )


def product_focus(sales: DataFrame, products: DataFrame, areas: int = 3, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products in each of the ``areas`` leading therapeutic areas."""
    leading = (
        therapeutic_area_ranking(sales, products)
        .where(F.col("sales_rank") <= areas)
        .select(F.col("sales_rank").alias("area_rank"), "therapeutic_area")
    )
    per_product = (
        sales_by_area(sales.select(key_or_zero("product_id"), "sale_amount"), products)
        .join(leading, "therapeutic_area", "inner")
    )
    order = Window.partitionBy("area_rank").orderBy(F.desc("total_sales"), F.asc("product_id"))
    top = per_product.withColumn("product_rank", F.row_number().over(order)).where(F.col("product_rank") <= k)
    return top.join(products.select("product_id", "product_name"), "product_id", "left").select(
        "area_rank",
        "therapeutic_area",
        "product_rank",
        "product_id",
        text_or_zero("product_name").alias("product_name"),
        "total_sales",
    )


def monthly_sales_by_area(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly sales per therapeutic area."""
    dated = sales.where(F.col("sale_date").isNotNull()).withColumn("month", month_start("sale_date"))
    return (
        sales_by_area(dated, products, "month")
        .groupBy("month", "therapeutic_area")
        .agg(F.sum("total_sales").cast(TOTAL).alias("total_sales"), F.sum("n_sales").alias("n_sales"))
    )


def _sales_per_attribute(sales: DataFrame, dim: DataFrame, key: str, attribute: str, count_name: str) -> DataFrame:
    per_key = sales.groupBy(key_or_zero(key)).agg(
        money_sum().alias("total_sales"), F.count(F.lit(1)).alias("n_sales")
    )
    return (
        per_key.join(dim.select(key, attribute), key, "left")
        .withColumn(attribute, text_or_zero(attribute))
        .groupBy(attribute)
        .agg(
            F.sum("total_sales").cast(TOTAL).alias("total_sales"),
            F.sum("n_sales").alias("n_sales"),
            F.count(F.lit(1)).alias(count_name),
        )
    )


def specialty_sales(sales: DataFrame, hcps: DataFrame) -> DataFrame:
    """Sales per HCP specialty: amount, rows and distinct HCPs."""
    return _sales_per_attribute(sales, hcps, "hcp_id", "specialty", "n_hcps")


def rep_region_sales(sales: DataFrame, sales_reps: DataFrame) -> DataFrame:
    """Sales per representative's assigned region: amount, rows and distinct representatives."""
    return _sales_per_attribute(sales, sales_reps, "sales_rep_id", "region_assigned", "n_reps")


def rep_reach_approx(sales: DataFrame, sales_reps: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per known representative: exact sales and HyperLogLog estimates of distinct products and HCPs.

    One aggregation with a sketch per group, no distinct-pair shuffle. A sketch starts as a
    short list and grows with what it has seen, so many small groups need little memory.
    ``rsd`` is the largest relative standard error.
    """
    size = math.ceil(2 * math.log2(1.04 / rsd))
    per_rep = sales.select(
        key_or_zero("sales_rep_id"), key_or_zero("product_id"), key_or_zero("hcp_id"), "sale_amount"
    ).groupBy("sales_rep_id").agg(
        money_sum().alias("total_sales"),
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", size)).alias("approx_products"),
        F.hll_sketch_estimate(F.hll_sketch_agg("hcp_id", size)).alias("approx_hcps"),
    )
    return per_rep.join(sales_reps.select("sales_rep_id"), "sales_rep_id", "left_semi")


def sales_weekday_profile(sales: DataFrame) -> DataFrame:
    """Sales per day of week (Monday 0 to Sunday 6): rows, exact total and mean amount.

    The day of week is one of the model's features; this shows how sales spread over it.
    Rows without a date are left out; NULL amounts count as 0.
    """
    from rxfield.functions.calendar import day_of_week

    amount = F.coalesce(F.col("sale_amount"), F.lit(0).cast("decimal(15,2)"))
    return (
        sales.where(F.col("sale_date").isNotNull())
        .groupBy(day_of_week("sale_date").alias("sale_day_of_week"))
        .agg(
            F.count(F.lit(1)).alias("n_sales"),
            F.sum(amount).cast(TOTAL).alias("total_sales"),
            (F.sum(amount).cast("double") / F.count(F.lit(1))).alias("avg_sale_amount"),
        )
        .orderBy("sale_day_of_week")
    )


def rep_territory_coverage(sales: DataFrame, sales_reps: DataFrame, territories: DataFrame) -> DataFrame:
    """Per known representative with sales: territories sold into and sales outside the assigned region.

    A sale is outside when both the representative's assigned region and the geographic
    area of the sale's territory are known and differ, case and outer blanks aside. Sales are reduced to one
    row per (representative, territory) before the territory join.
    """
    per_pair = (
        sales.where(F.col("sales_rep_id").isNotNull())
        .groupBy("sales_rep_id", "territory_id")
        .agg(F.count(F.lit(1)).alias("n"), money_sum().alias("amount"))
    )
    reps = sales_reps.select("sales_rep_id", "region_assigned")
    areas = territories.select("territory_id", "geographic_area")
    pairs = per_pair.join(reps, "sales_rep_id", "inner").join(areas, "territory_id", "left")
    known = F.col("region_assigned").isNotNull() & F.col("geographic_area").isNotNull()
    outside = known & (F.lower(F.trim("region_assigned")) != F.lower(F.trim("geographic_area")))
    return (
        pairs.groupBy("sales_rep_id")
        .agg(
            F.count(F.col("territory_id")).alias("n_territories"),
            F.sum("n").alias("n_sales"),
            F.sum(F.when(known, F.col("n")).otherwise(0)).alias("n_region_known"),
            F.sum(F.when(outside, F.col("n")).otherwise(0)).alias("n_outside_region"),
            F.coalesce(F.sum(F.when(outside, F.col("amount"))), F.lit(0)).cast(TOTAL).alias("amount_outside_region"),
        )
        .withColumn(
            "share_outside_region",
            F.when(F.col("n_region_known") > 0, F.col("n_outside_region") / F.col("n_region_known")),
        )
        .drop("n_region_known")
    )


def sale_resend_audit(sales: DataFrame) -> DataFrame:
    """Per month of the first version of a sale id: how sales arrived.

    For every sale_id: its stored rows, its distinct versions (rows differing anywhere),
    and so whether it was re-sent unchanged or amended. One row per month of the
    sale id's earliest non-null date (NULL when it has none): sale ids, rows, exact
    re-sent rows (rows beyond the first of each version) and amended sale ids (more than
    one version). Copies collapse in the first, partial aggregation.
    """
    cols = sales.columns
    versions = sales.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("sale_id").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_versions"),
        F.min("sale_date").alias("_first_date"),
    )
    return per_id.groupBy(month_start("_first_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_sale_ids"),
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.sum(F.col("_rows") - F.col("_versions")).cast("bigint").alias("n_resent_rows"),
        F.count_if(F.col("_versions") > 1).alias("n_amended_ids"),
    )


INTERACTION_TYPE_MIX_SQL = """
SELECT interaction_type, CAST(count(*) AS BIGINT) AS n_interactions,
       CAST(count(DISTINCT hcp_id) AS BIGINT) AS n_hcps,
       CAST(avg(duration_minutes) AS DOUBLE) AS avg_duration_minutes
FROM hcp_interactions GROUP BY interaction_type
"""

REP_INTERACTION_ACTIVITY_SQL = """
WITH i AS (SELECT sales_rep_id, hcp_id FROM hcp_interactions WHERE sales_rep_id IS NOT NULL),
     s AS (SELECT sales_rep_id, hcp_id FROM sales_data WHERE sales_rep_id IS NOT NULL),
     reps AS (SELECT sales_rep_id FROM i UNION SELECT sales_rep_id FROM s),
     ci AS (SELECT DISTINCT sales_rep_id, hcp_id FROM i WHERE hcp_id IS NOT NULL),
     cs AS (SELECT DISTINCT sales_rep_id, hcp_id FROM s WHERE hcp_id IS NOT NULL)
SELECT r.sales_rep_id,
  CAST((SELECT count(*) FROM i WHERE i.sales_rep_id = r.sales_rep_id) AS BIGINT) AS n_interactions,
  CAST((SELECT count(*) FROM ci WHERE ci.sales_rep_id = r.sales_rep_id) AS BIGINT) AS n_hcps_contacted,
  CAST((SELECT count(*) FROM cs WHERE cs.sales_rep_id = r.sales_rep_id) AS BIGINT) AS n_hcps_sold,
  CAST((SELECT count(*) FROM ci JOIN cs USING (sales_rep_id, hcp_id)
        WHERE ci.sales_rep_id = r.sales_rep_id) AS BIGINT) AS n_hcps_both
FROM reps r
"""

ENGAGED_HCPS_WITHOUT_SALES_SQL = """
SELECT h.hcp_id, h.hcp_name, h.specialty, CAST(count(*) AS BIGINT) AS total_interactions,
       max(i.interaction_date) AS last_interaction_date
FROM hcps h JOIN hcp_interactions i ON h.hcp_id = i.hcp_id
WHERE NOT EXISTS (SELECT 1 FROM sales_data s WHERE s.hcp_id = h.hcp_id)
GROUP BY h.hcp_id, h.hcp_name, h.specialty
"""

HCP_TERRITORY_MISMATCH_SQL = """
SELECT h.primary_territory_id, CAST(count(*) AS BIGINT) AS n_sales,
       CAST(count(*) FILTER (WHERE s.territory_id <> h.primary_territory_id) AS BIGINT) AS n_outside,
       CAST(coalesce(sum(coalesce(s.sale_amount, 0)) FILTER (WHERE s.territory_id <> h.primary_territory_id), 0)
            AS DECIMAL(25,2)) AS amount_outside,
       CAST(count(*) FILTER (WHERE s.territory_id <> h.primary_territory_id) AS DOUBLE) / count(*) AS share_outside
FROM sales_data s JOIN hcps h ON s.hcp_id = h.hcp_id
WHERE s.territory_id IS NOT NULL AND h.primary_territory_id IS NOT NULL
GROUP BY 1
"""

TERRITORY_SEGMENT_MIX_SQL = """
WITH m AS (SELECT territory_id, disease_area, CAST(count(*) AS BIGINT) AS n_segments,
                  CAST(coalesce(sum(patient_count), 0) AS BIGINT) AS total_patients
           FROM patient_segments WHERE territory_id IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN sum(total_patients) OVER (PARTITION BY territory_id) <> 0
          THEN total_patients / sum(total_patients) OVER (PARTITION BY territory_id) END AS patient_share
FROM m
"""

MONTHLY_INTERACTION_TREND_SQL = """
SELECT CAST(date_trunc('month', interaction_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS n_interactions, CAST(count(DISTINCT hcp_id) AS BIGINT) AS n_hcps,
       CAST(count(DISTINCT sales_rep_id) AS BIGINT) AS n_reps
FROM hcp_interactions WHERE interaction_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

TERRITORY_REALIGNMENT_SQL = """
WITH s AS (SELECT territory_id, sum(coalesce(sale_amount, 0)) AS amount FROM sales_data
           WHERE territory_id IS NOT NULL GROUP BY 1),
     t AS (SELECT t.territory_id, t.territory_name, t.potential_revenue, t.target_patient_population,
                  CAST(coalesce(s.amount, 0) AS DECIMAL(25,2)) AS total_sales
           FROM territories t LEFT JOIN s ON t.territory_id = s.territory_id)
SELECT *, CAST(potential_revenue - total_sales AS DECIMAL(26,2)) AS revenue_gap,
       CASE WHEN potential_revenue IS NOT NULL THEN CAST(row_number() OVER (
         ORDER BY potential_revenue - total_sales DESC NULLS LAST, territory_id) AS INTEGER) END AS gap_rank
FROM t
"""

TARGETED_HCP_ENGAGEMENT_SQL = """
WITH i AS (SELECT hcp_id, count(*) AS n FROM hcp_interactions WHERE hcp_id IS NOT NULL GROUP BY 1),
     c AS (SELECT h.primary_territory_id, h.hcp_id, i.n AS total_interactions,
                  row_number() OVER (PARTITION BY h.primary_territory_id ORDER BY i.n DESC, h.hcp_id) AS r
           FROM hcps h JOIN i ON h.hcp_id = i.hcp_id WHERE h.primary_territory_id IS NOT NULL),
     s AS (SELECT hcp_id, sum(coalesce(sale_amount, 0)) AS amount FROM sales_data GROUP BY 1)
SELECT c.primary_territory_id, CAST(c.r AS INTEGER) AS hcp_rank, c.hcp_id,
       CAST(c.total_interactions AS BIGINT) AS total_interactions,
       CAST(coalesce(s.amount, 0) AS DECIMAL(25,2)) AS total_sales
FROM c LEFT JOIN s ON c.hcp_id = s.hcp_id WHERE c.r <= 10
"""

PRODUCT_FOCUS_SQL = """
WITH a AS (SELECT coalesce(s.product_id, 0) AS product_id, coalesce(p.therapeutic_area, '0') AS area,
                  coalesce(s.sale_amount, 0) AS amount
           FROM sales_data s LEFT JOIN products p ON s.product_id = p.product_id),
     ar AS (SELECT area, row_number() OVER (ORDER BY sum(amount) DESC, area) AS area_rank
            FROM a GROUP BY area),
     pr AS (SELECT ar.area_rank, a.area, a.product_id, CAST(sum(a.amount) AS DECIMAL(25,2)) AS total_sales,
                   row_number() OVER (PARTITION BY ar.area_rank ORDER BY sum(a.amount) DESC, a.product_id) AS product_rank
            FROM a JOIN ar ON a.area = ar.area WHERE ar.area_rank <= 3 GROUP BY 1, 2, 3)
SELECT CAST(pr.area_rank AS INTEGER) AS area_rank, pr.area AS therapeutic_area,
       CAST(pr.product_rank AS INTEGER) AS product_rank, pr.product_id,
       coalesce(p.product_name, '0') AS product_name, pr.total_sales
FROM pr LEFT JOIN products p ON pr.product_id = p.product_id WHERE pr.product_rank <= 5
"""

MONTHLY_SALES_BY_AREA_SQL = """
SELECT CAST(date_trunc('month', s.sale_date) AS DATE) AS month, coalesce(p.therapeutic_area, '0') AS therapeutic_area,
       CAST(coalesce(sum(s.sale_amount), 0) AS DECIMAL(25,2)) AS total_sales, CAST(count(*) AS BIGINT) AS n_sales
FROM sales_data s LEFT JOIN products p ON s.product_id = p.product_id
WHERE s.sale_date IS NOT NULL GROUP BY 1, 2
"""

SPECIALTY_SALES_SQL = """
SELECT coalesce(h.specialty, '0') AS specialty,
       CAST(coalesce(sum(s.sale_amount), 0) AS DECIMAL(25,2)) AS total_sales,
       CAST(count(*) AS BIGINT) AS n_sales, CAST(count(DISTINCT coalesce(s.hcp_id, 0)) AS BIGINT) AS n_hcps
FROM sales_data s LEFT JOIN hcps h ON s.hcp_id = h.hcp_id GROUP BY 1
"""

REP_REGION_SALES_SQL = """
SELECT coalesce(r.region_assigned, '0') AS region_assigned,
       CAST(coalesce(sum(s.sale_amount), 0) AS DECIMAL(25,2)) AS total_sales,
       CAST(count(*) AS BIGINT) AS n_sales, CAST(count(DISTINCT coalesce(s.sales_rep_id, 0)) AS BIGINT) AS n_reps
FROM sales_data s LEFT JOIN sales_reps r ON s.sales_rep_id = r.sales_rep_id GROUP BY 1
"""

SALES_WEEKDAY_PROFILE_SQL = """
SELECT CAST(isodow(sale_date) - 1 AS INTEGER) AS sale_day_of_week, CAST(count(*) AS BIGINT) AS n_sales,
       CAST(sum(coalesce(sale_amount, 0)) AS DECIMAL(25,2)) AS total_sales,
       CAST(sum(coalesce(sale_amount, 0)) AS DOUBLE) / count(*) AS avg_sale_amount
FROM sales_data WHERE sale_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

SALE_RESEND_AUDIT_SQL = """
WITH v AS (SELECT sale_id, product_id, sales_rep_id, territory_id, hcp_id, sale_amount, sale_date,
                  count(*) AS copies
           FROM sales_data GROUP BY ALL),
     i AS (SELECT sale_id, sum(copies) AS n_rows, count(*) AS versions, min(sale_date) AS first_date
           FROM v GROUP BY sale_id)
SELECT CAST(date_trunc('month', first_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n_sale_ids,
       CAST(sum(n_rows) AS BIGINT) AS n_rows, CAST(sum(n_rows - versions) AS BIGINT) AS n_resent_rows,
       CAST(count(*) FILTER (WHERE versions > 1) AS BIGINT) AS n_amended_ids
FROM i GROUP BY 1
"""

REP_TERRITORY_COVERAGE_SQL = """
WITH s AS (SELECT s.sales_rep_id, s.territory_id, coalesce(s.sale_amount, 0) AS amount,
                  lower(trim(r.region_assigned)) AS region_assigned,
                  lower(trim(t.geographic_area)) AS geographic_area
           FROM sales_data s JOIN sales_reps r ON s.sales_rep_id = r.sales_rep_id
           LEFT JOIN territories t ON s.territory_id = t.territory_id)
SELECT sales_rep_id, CAST(count(DISTINCT territory_id) AS BIGINT) AS n_territories,
       CAST(count(*) AS BIGINT) AS n_sales,
       CAST(count(*) FILTER (WHERE region_assigned <> geographic_area) AS BIGINT) AS n_outside_region,
       CAST(coalesce(sum(amount) FILTER (WHERE region_assigned <> geographic_area), 0) AS DECIMAL(25,2))
         AS amount_outside_region,
       CASE WHEN count(*) FILTER (WHERE region_assigned IS NOT NULL AND geographic_area IS NOT NULL) > 0
            THEN CAST(count(*) FILTER (WHERE region_assigned <> geographic_area) AS DOUBLE)
                 / count(*) FILTER (WHERE region_assigned IS NOT NULL AND geographic_area IS NOT NULL) END
         AS share_outside_region
FROM s GROUP BY sales_rep_id
"""
