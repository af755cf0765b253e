"""The enriched sales table: one row per sale with every attribute the reports and model use.

Plan shape: interaction and patient facts are aggregated to one row per HCP and per
territory *before* they are joined, so the joins never multiply sales. Each summary is
first combined with its dimension (HCP attributes with the per-HCP interaction counts,
territory attributes with the per-territory patient figures) by a full outer join of
two tables keyed alike, which costs a dimension-sized shuffle. Sales then join each
profile once, on the sale's own key, with left joins: four joins of the fact instead of
six. Every fact join has shuffled inputs on both sides (or a broadcast), so adaptive
execution can split a hot key's partition, such as the clinic group holding a large
share of sales, and broadcast the profiles that turn out small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxfield.functions.calendar import day_of_week, midnight, month_of, quarter_of, year_of
from rxfield.functions.nulls import zero_fill

ENRICHED_COLUMNS = [
    "sale_id",
    "product_id",
    "sales_rep_id",
    "territory_id",
    "hcp_id",
    "sale_amount",
    "sale_date",
    "product_name",
    "therapeutic_area",
    "launch_date",
    "rep_name",
    "region_assigned",
    "territory_name",
    "geographic_area",
    "total_population",
    "target_patient_population",
    "potential_revenue",
    "hcp_name",
    "specialty",
    "clinic_location_city",
    "clinic_location_state",
    "primary_territory_id",
    "sale_month",
    "sale_quarter",
    "sale_day_of_week",
    "sale_year",
    "total_interactions",
    "avg_duration_minutes",
    "total_territory_patients",
    "avg_territory_treatment_cost",
]


def hcp_interaction_summary(interactions: DataFrame) -> DataFrame:
    """Per HCP with interactions: their count (repeats included) and mean known duration.

    Rows without an HCP are left out. The aggregate is partial per task first, so the
    hot clinic group costs one row per task in the shuffle.
    """
    return (
        interactions.where(F.col("hcp_id").isNotNull())
        .groupBy("hcp_id")
        .agg(
            F.count(F.lit(1)).alias("total_interactions"),
            F.avg("duration_minutes").cast("double").alias("avg_duration_minutes"),
        )
    )


def territory_patient_summary(segments: DataFrame) -> DataFrame:
    """Per territory with segments: total patients and the unweighted mean segment cost.

    The mean divides the exact decimal sum, as a double, by the count, so it does not
    depend on how decimal averages round.
    """
    cost = F.col("average_treatment_cost")
    return (
        segments.where(F.col("territory_id").isNotNull())
        .groupBy("territory_id")
        .agg(
            F.coalesce(F.sum("patient_count"), F.lit(0)).cast("bigint").alias("total_territory_patients"),
            F.sum(cost).alias("_cost_sum"),
            F.count(cost).alias("_cost_n"),
        )
        .select(
            "territory_id",
            "total_territory_patients",
            F.when(F.col("_cost_n") > 0, F.col("_cost_sum").cast("double") / F.col("_cost_n")).alias(
                "avg_territory_treatment_cost"
            ),
        )
    )


def with_calendar(sales: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Adds month, quarter, Monday-0 day of week and year of the sale date."""
    d = F.col(date_col)
    return sales.withColumns(
        {
            "sale_month": month_of(d),
            "sale_quarter": quarter_of(d),
            "sale_day_of_week": day_of_week(d),
            "sale_year": year_of(d),
        }
    )


def sale_calendar_features(sales: DataFrame) -> DataFrame:
    """Calendar features of every sale, with the date as a timestamp at midnight."""
    return with_calendar(sales).select(
        "sale_id",
        "sale_date",
        midnight("sale_date").alias("sale_ts"),
        "sale_month",
        "sale_quarter",
        "sale_day_of_week",
        "sale_year",
    )


def enrich_sales(
    sales: DataFrame,
    products: DataFrame,
    sales_reps: DataFrame,
    territories: DataFrame,
    hcps: DataFrame,
    interactions: DataFrame,
    segments: DataFrame,
) -> DataFrame:
    """The 30-column enriched sales table, zero-filled except for the two dates.

    Left joins keep every sale, repeats included; a missing key becomes 0 and an
    orphan key keeps its value with zero-filled attributes.
    """
    prod = products.select("product_id", "product_name", "therapeutic_area", "launch_date")
    reps = sales_reps.select("sales_rep_id", "rep_name", "region_assigned")
    terr = territories.select(
        "territory_id",
        "territory_name",
        "geographic_area",
        "total_population",
        "target_patient_population",
        "potential_revenue",
    )
    hcp = hcps.select(
        "hcp_id",
        "hcp_name",
        "specialty",
        "clinic_location_city",
        "clinic_location_state",
        "primary_territory_id",
    )
    hcp_profile = hcp.join(hcp_interaction_summary(interactions), "hcp_id", "full_outer")
    territory_profile = terr.join(territory_patient_summary(segments), "territory_id", "full_outer")
    wide = (
        sales.join(prod, "product_id", "left")
        .join(reps, "sales_rep_id", "left")
        .join(territory_profile, "territory_id", "left")
        .join(hcp_profile, "hcp_id", "left")
    )
    wide = with_calendar(wide)
    return zero_fill(wide.select(*ENRICHED_COLUMNS), keep=("sale_date", "launch_date"))


HCP_INTERACTION_SUMMARY_SQL = """
SELECT hcp_id, CAST(count(*) AS BIGINT) AS total_interactions,
       CAST(avg(duration_minutes) AS DOUBLE) AS avg_duration_minutes
FROM hcp_interactions WHERE hcp_id IS NOT NULL GROUP BY hcp_id
"""

TERRITORY_PATIENT_SUMMARY_SQL = """
SELECT territory_id,
       CAST(coalesce(sum(patient_count), 0) AS BIGINT) AS total_territory_patients,
       CAST(sum(average_treatment_cost) AS DOUBLE) / count(average_treatment_cost)
         AS avg_territory_treatment_cost
FROM patient_segments WHERE territory_id IS NOT NULL GROUP BY territory_id
"""

SALE_CALENDAR_FEATURES_SQL = """
SELECT sale_id, sale_date, CAST(sale_date AS TIMESTAMP) AS sale_ts,
       CAST(month(sale_date) AS INTEGER) AS sale_month,
       CAST(quarter(sale_date) AS INTEGER) AS sale_quarter,
       CAST(isodow(sale_date) - 1 AS INTEGER) AS sale_day_of_week,
       CAST(year(sale_date) AS INTEGER) AS sale_year
FROM sales_data
"""

ENRICHED_SALES_SQL = f"""
WITH hs AS ({HCP_INTERACTION_SUMMARY_SQL}), ts AS ({TERRITORY_PATIENT_SUMMARY_SQL})
SELECT coalesce(s.sale_id, 0) AS sale_id, coalesce(s.product_id, 0) AS product_id,
       coalesce(s.sales_rep_id, 0) AS sales_rep_id, coalesce(s.territory_id, 0) AS territory_id,
       coalesce(s.hcp_id, 0) AS hcp_id, coalesce(s.sale_amount, 0) AS sale_amount, s.sale_date,
       coalesce(p.product_name, '0') AS product_name,
       coalesce(p.therapeutic_area, '0') AS therapeutic_area, p.launch_date,
       coalesce(r.rep_name, '0') AS rep_name, coalesce(r.region_assigned, '0') AS region_assigned,
       coalesce(t.territory_name, '0') AS territory_name,
       coalesce(t.geographic_area, '0') AS geographic_area,
       coalesce(t.total_population, 0) AS total_population,
       coalesce(t.target_patient_population, 0) AS target_patient_population,
       coalesce(t.potential_revenue, 0) AS potential_revenue,
       coalesce(h.hcp_name, '0') AS hcp_name, coalesce(h.specialty, '0') AS specialty,
       coalesce(h.clinic_location_city, '0') AS clinic_location_city,
       coalesce(h.clinic_location_state, '0') AS clinic_location_state,
       coalesce(h.primary_territory_id, 0) AS primary_territory_id,
       coalesce(CAST(month(s.sale_date) AS INTEGER), 0) AS sale_month,
       coalesce(CAST(quarter(s.sale_date) AS INTEGER), 0) AS sale_quarter,
       coalesce(CAST(isodow(s.sale_date) - 1 AS INTEGER), 0) AS sale_day_of_week,
       coalesce(CAST(year(s.sale_date) AS INTEGER), 0) AS sale_year,
       coalesce(hs.total_interactions, 0) AS total_interactions,
       coalesce(hs.avg_duration_minutes, 0) AS avg_duration_minutes,
       coalesce(ts.total_territory_patients, 0) AS total_territory_patients,
       coalesce(ts.avg_territory_treatment_cost, 0) AS avg_territory_treatment_cost
FROM sales_data s
LEFT JOIN products p ON s.product_id = p.product_id
LEFT JOIN sales_reps r ON s.sales_rep_id = r.sales_rep_id
LEFT JOIN territories t ON s.territory_id = t.territory_id
LEFT JOIN hcps h ON s.hcp_id = h.hcp_id
LEFT JOIN hs ON s.hcp_id = hs.hcp_id
LEFT JOIN ts ON s.territory_id = ts.territory_id
"""
