"""Patient-journey milestones: the standard steps of each disease, and where journeys slow down."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Standard journey milestones per disease area, in journey order.
STANDARD_MILESTONES = {
    "Diabetes": ["Diagnosis to First Rx", "First Rx to Adherence", "Adherence to HbA1c Control"],
    "Oncology": ["Diagnosis to Treatment Initiation", "First Line to Second Line Therapy", "Remission/Relapse"],
    "Hypertension": ["Diagnosis to BP Control", "Annual Follow-up", "Medication Change"],
    "Asthma": ["Diagnosis to Inhaler Use", "Exacerbation Management", "Annual Review"],
    "Arthritis": ["Diagnosis to Pain Management", "Physio Referral", "Surgery Decision"],
}
# Milestones of any other disease area, including a missing one.
FALLBACK_MILESTONES = ["General Milestone 1", "General Milestone 2"]


def expand_milestones(
    segments: DataFrame,
    standard: dict[str, list[str]] | None = None,
    fallback: list[str] | None = None,
) -> DataFrame:
    """One row per segment and milestone of its disease area, with position 1, 2, 3.

    The lookup is a literal map inside the plan, so the expansion is a generator in the
    scan's own stage. The disease area must match exactly (case and blanks matter).
    """
    standard = STANDARD_MILESTONES if standard is None else standard
    fallback = FALLBACK_MILESTONES if fallback is None else fallback
    pairs = []
    for disease, steps in standard.items():
        pairs += [F.lit(disease), F.array(*[F.lit(s) for s in steps])]
    lookup = F.create_map(*pairs)
    steps = F.coalesce(F.try_element_at(lookup, F.col("disease_area")), F.array(*[F.lit(s) for s in fallback]))
    return segments.select("patient_segment_id", F.posexplode(steps).alias("pos", "milestone_type")).select(
        "patient_segment_id", (F.col("pos") + 1).cast("int").alias("position"), "milestone_type"
    )


def journey_bottlenecks(milestones: DataFrame, segments: DataFrame) -> DataFrame:
    """Patient-weighted mean days to each milestone per disease area, slowest ranked first."""
    seg = segments.select("patient_segment_id", "disease_area", "patient_count")
    rows = milestones.join(seg, "patient_segment_id", "inner").where(
        F.col("disease_area").isNotNull()
        & F.col("milestone_type").isNotNull()
        & F.col("average_days_to_milestone").isNotNull()
        & F.col("patient_count").isNotNull()
    )
    weighted = (
        rows.groupBy("disease_area", "milestone_type")
        .agg(
            F.countDistinct("patient_segment_id").alias("n_segments"),
            F.sum(F.col("patient_count").cast("bigint")).alias("total_patients"),
            F.sum(F.col("patient_count").cast("bigint") * F.col("average_days_to_milestone")).alias("_days"),
        )
        .withColumn("weighted_avg_days", F.try_divide(F.col("_days").cast("double"), F.col("total_patients")))
    )
    order = Window.partitionBy("disease_area").orderBy(
        F.col("weighted_avg_days").desc_nulls_last(), F.asc("milestone_type")
    )
    return weighted.withColumn("slowest_rank", F.row_number().over(order)).select(
        "disease_area", "milestone_type", "n_segments", "total_patients", "weighted_avg_days", "slowest_rank"
    )


def _expand_sql() -> str:
    rows = [
        f"('{d}', {i + 1}, '{s}')" for d, steps in STANDARD_MILESTONES.items() for i, s in enumerate(steps)
    ]
    fb = " UNION ALL ".join(f"SELECT {i + 1} AS position, '{s}' AS milestone_type" for i, s in enumerate(FALLBACK_MILESTONES))
    known = ", ".join(f"'{d}'" for d in STANDARD_MILESTONES)
    return f"""
WITH lookup(disease_area, position, milestone_type) AS (VALUES {', '.join(rows)})
SELECT s.patient_segment_id, CAST(l.position AS INTEGER) AS position, l.milestone_type
FROM patient_segments s JOIN lookup l ON s.disease_area = l.disease_area
UNION ALL
SELECT s.patient_segment_id, CAST(f.position AS INTEGER), f.milestone_type
FROM patient_segments s, ({fb}) f
WHERE s.disease_area IS NULL OR s.disease_area NOT IN ({known})
"""


EXPAND_MILESTONES_SQL = _expand_sql()

JOURNEY_BOTTLENECKS_SQL = """
WITH r AS (SELECT s.disease_area, m.milestone_type, m.patient_segment_id, s.patient_count,
                  m.average_days_to_milestone AS days
           FROM journey_milestones m JOIN patient_segments s ON m.patient_segment_id = s.patient_segment_id
           WHERE s.disease_area IS NOT NULL AND m.milestone_type IS NOT NULL
             AND m.average_days_to_milestone IS NOT NULL AND s.patient_count IS NOT NULL),
     g AS (SELECT disease_area, milestone_type, CAST(count(DISTINCT patient_segment_id) AS BIGINT) AS n_segments,
                  CAST(sum(patient_count) AS BIGINT) AS total_patients,
                  CAST(sum(CAST(patient_count AS BIGINT) * days) AS DOUBLE) / sum(patient_count) AS weighted_avg_days
           FROM r GROUP BY 1, 2)
SELECT *, CAST(row_number() OVER (PARTITION BY disease_area ORDER BY weighted_avg_days DESC NULLS LAST,
                                  milestone_type) AS INTEGER) AS slowest_rank
FROM g
"""
