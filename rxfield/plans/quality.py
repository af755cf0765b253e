"""Jobs over the raw tables: typed scans, shapes, integrity checks and milestone keys."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from rxfield.operators import keys, milestones, quality
from rxfield.schemas import JOURNEY_MILESTONES, TABLES
from rxfield.sources import tables as src

log = logging.getLogger(__name__)


def _raw(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t.name: src.read_table(spark, tables_dir, t.name) for t in TABLES}


def typed_sales_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the sales table, with the declared columns and types."""
    return src.read_table(spark, tables_dir, "sales_data")


def scan_or_empty(spark: SparkSession, tables_dir: str, name: str = "hcp_interactions") -> DataFrame:
    """A table as stored, or zero rows of its declared schema when it is missing."""
    scan_log = src.ScanLog()
    df = src.scan_or_empty(spark, tables_dir, name, fallback=True, scan_log=scan_log)
    for missing in scan_log.missing:
        log.warning("read of table %s failed: not found; continuing with an empty table", missing)
    return df


def table_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of each table as its files hold them, whatever is declared."""
    return src.table_shapes({t.name: spark.read.parquet(src.table_path(tables_dir, t.name)) for t in TABLES})


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validation_report(_raw(spark, tables_dir))


def primary_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.primary_key_check(_raw(spark, tables_dir))


def foreign_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.foreign_key_check(_raw(spark, tables_dir))


def not_null_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.not_null_check(_raw(spark, tables_dir))


def type_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.type_conformance(_raw(spark, tables_dir))


def surrogate_keys(spark: SparkSession, tables_dir: str, start: int = 0) -> DataFrame:
    """Milestone rows numbered start+1, ... in stored order, as an auto-increment would."""
    positioned = src.read_with_position(spark, tables_dir, "journey_milestones")
    numbered = keys.number_in_stored_order(positioned, start, name="milestone_id")
    return numbered.select("milestone_id", *JOURNEY_MILESTONES.column_names)


def expand_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return milestones.expand_milestones(src.read_table(spark, tables_dir, "patient_segments"))


def journey_bottlenecks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return milestones.journey_bottlenecks(
        src.read_table(spark, tables_dir, "journey_milestones"),
        src.read_table(spark, tables_dir, "patient_segments"),
    )
