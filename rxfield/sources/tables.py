"""Reading the raw tables with their declared schema.

A table lives at ``<tables_dir>/<name>.parquet`` (a file or a folder of files).
Reads always apply the declared schema, so types never depend on inference and a
folder of many files reads the same as one file.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxfield.schemas import SPECS, TABLES, spec

log = logging.getLogger(__name__)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """All rows of a raw table, with its declared columns and types."""
    s = spec(name)
    return spark.read.schema(s.schema).parquet(table_path(tables_dir, name))


def read_with_position(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A raw table plus each row's file and position in it, i.e. its stored order."""
    s = spec(name)
    df = spark.read.schema(s.schema).parquet(table_path(tables_dir, name))
    return df.select(
        *s.column_names,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def is_missing_table_error(err: AnalysisException) -> bool:
    """True when a read failed only because the path does not exist."""
    cond = ""
    for getter in ("getCondition", "getErrorClass"):
        try:
            cond = getattr(err, getter)() or ""
            if cond:
                break
        except Exception:
            continue
    return cond == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


@dataclass
class ScanLog:
    """Names of tables a fallback read found missing."""

    missing: list[str] = field(default_factory=list)


def scan_or_empty(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    *,
    fallback: bool = True,
    scan_log: ScanLog | None = None,
) -> DataFrame:
    """Read a table; with ``fallback`` a missing one gives zero rows of its declared schema.

    The missing table is logged by name and added to ``scan_log``. Any other read
    error is raised, and without ``fallback`` a missing table is raised too.
    """
    s = spec(name)
    try:
        df = read_table(spark, tables_dir, name)
        df.schema  # resolves the path now, so a missing table shows here
        return df
    except AnalysisException as err:
        if not (fallback and is_missing_table_error(err)):
            raise
        log.warning("table %s not found under %s; using an empty table", name, tables_dir)
        if scan_log is not None:
            scan_log.missing.append(name)
        return spark.createDataFrame([], s.schema)


class SalesTables:
    """Lazy, typed access to the eight raw tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def products(self) -> DataFrame:
        return self.read("products")

    @cached_property
    def territories(self) -> DataFrame:
        return self.read("territories")

    @cached_property
    def sales_reps(self) -> DataFrame:
        return self.read("sales_reps")

    @cached_property
    def hcps(self) -> DataFrame:
        return self.read("hcps")

    @cached_property
    def sales(self) -> DataFrame:
        return self.read("sales_data")

    @cached_property
    def interactions(self) -> DataFrame:
        return self.read("hcp_interactions")

    @cached_property
    def segments(self) -> DataFrame:
        return self.read("patient_segments")

    @cached_property
    def milestones(self) -> DataFrame:
        return self.read("journey_milestones")

    def all(self) -> dict[str, DataFrame]:
        return {t.name: self.read(t.name) for t in TABLES}


SHAPES_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
        T.StructField("column_count", T.IntegerType(), False),
    ]
)


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of each table: one small aggregate per table, unioned."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{t.name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST({len(t.columns)} AS INTEGER) AS column_count FROM {t.name}"
    for t in TABLES
)

TYPED_SALES_SCAN_SQL = (
    "SELECT CAST(sale_id AS BIGINT) AS sale_id, CAST(product_id AS BIGINT) AS product_id, "
    "CAST(sales_rep_id AS BIGINT) AS sales_rep_id, CAST(territory_id AS BIGINT) AS territory_id, "
    "CAST(hcp_id AS BIGINT) AS hcp_id, CAST(sale_amount AS DECIMAL(15,2)) AS sale_amount, "
    "CAST(sale_date AS DATE) AS sale_date FROM sales_data"
)

SCAN_INTERACTIONS_SQL = (
    "SELECT interaction_id, hcp_id, sales_rep_id, interaction_date, interaction_type, "
    "duration_minutes FROM hcp_interactions"
)

__all__ = [
    "SPECS",
    "SalesTables",
    "ScanLog",
    "read_table",
    "read_with_position",
    "scan_or_empty",
    "table_path",
    "table_shapes",
]
