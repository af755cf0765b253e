"""One spelling for every category, chosen by vote over all tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORY_COLUMNS = (
    ("products", "therapeutic_area"),
    ("territories", "geographic_area"),
    ("sales_reps", "region_assigned"),
    ("hcps", "specialty"),
    ("hcp_interactions", "interaction_type"),
    ("patient_segments", "disease_area"),
    ("patient_segments", "disease_stage"),
    ("journey_milestones", "milestone_type"),
)

# A spelling list up to this many rows is broadcast to the rows it corrects.
BROADCAST_SPELLINGS = 100_000


def preferred_spellings(tables: dict[str, DataFrame]) -> DataFrame:
    """Every stored value of the category columns, its preferred spelling, and the rows that hold it.

    Values that differ only in case or in blanks around them are one category. Its
    spelling is the one most rows use over all columns; of equally common ones the first
    in code-point order.
    """
    counts = reduce(
        DataFrame.unionByName,
        [
            tables[table]
            .where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("stored_value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "stored_value", "n_rows")
            for table, column in CATEGORY_COLUMNS
        ],
    ).withColumn("spelling", F.trim("stored_value"))
    preferred = (
        counts.groupBy("spelling")
        .agg(F.sum("n_rows").alias("votes"))
        .groupBy(F.lower("spelling").alias("category"))
        .agg(F.min(F.struct(-F.col("votes"), "spelling")).alias("first"))
        .select("category", F.col("first.spelling").alias("preferred_value"))
    )
    return counts.join(preferred, F.lower("spelling") == F.col("category")).select(
        "table_name", "column_name", "stored_value", "preferred_value", "n_rows"
    )


def conform(table: DataFrame, name: str, spellings: DataFrame) -> DataFrame:
    """``table`` with the preferred spelling in its category columns and all else unchanged.

    ``spellings`` should be a written table. Only values that change take part in the join.
    """
    changes = spellings.where((F.col("table_name") == name) & (F.col("stored_value") != F.col("preferred_value")))
    for owner, column in CATEGORY_COLUMNS:
        if owner != name:
            continue
        renamed = changes.where(F.col("column_name") == column).select(
            F.col("stored_value").alias(column), F.col("preferred_value").alias("_preferred")
        )
        few = renamed.limit(BROADCAST_SPELLINGS + 1).count() <= BROADCAST_SPELLINGS
        table = table.join(F.broadcast(renamed) if few else renamed, column, "left").select(
            *[F.coalesce("_preferred", c).alias(c) if c == column else c for c in table.columns]
        )
    return table


def _counts_sql(table: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS stored_value, count(*) AS n_rows "
        f"FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"
    )


CONFORMED_CATEGORIES_SQL = f"""
WITH c AS ({" UNION ALL ".join(_counts_sql(t, c) for t, c in CATEGORY_COLUMNS)}),
     v AS (SELECT trim(stored_value, ' ') AS spelling, sum(n_rows) AS votes FROM c GROUP BY 1),
     p AS (SELECT lower(spelling) AS category, spelling,
                  row_number() OVER (PARTITION BY lower(spelling) ORDER BY votes DESC, spelling) AS r FROM v)
SELECT table_name, column_name, stored_value, spelling AS preferred_value, n_rows
FROM c JOIN p ON category = lower(trim(stored_value, ' ')) AND r = 1
"""
