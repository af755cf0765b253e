"""Jobs that write the raw tables anew: with one spelling for each category, or as text for a database."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxfield.operators import conform
from rxfield.schemas import TABLES
from rxfield.session import new_run_dir
from rxfield.sinks import text_lines
from rxfield.sources.tables import SalesTables, read_table, table_path


def conformed_categories(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the tables that hold categories with one spelling for each; returns the spellings.

    The tables go to ``out_dir``, by default a new folder in the shared one, under the
    names they are read by. Running the job on its own result changes nothing.
    """
    out_dir = out_dir or new_run_dir(spark, "conformed_categories")
    tables = SalesTables(spark, tables_dir).all()
    conform.preferred_spellings(tables).write.parquet(f"{out_dir}/spellings")
    spellings = spark.read.parquet(f"{out_dir}/spellings")
    for name in dict.fromkeys(table for table, _ in conform.CATEGORY_COLUMNS):
        conform.conform(tables[name], name, spellings).write.parquet(table_path(out_dir, name))
    return spellings


def database_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes each raw table as text lines to a folder of its own; returns all lines.

    The folders are named as the tables and lie in ``out_dir``, by default a new folder in the shared one.
    """
    out_dir = out_dir or new_run_dir(spark, "database_export")
    lines = []
    for t in TABLES:
        text_lines.write_lines(read_table(spark, tables_dir, t.name), f"{out_dir}/{t.name}")
        lines.append(text_lines.read_lines(spark, f"{out_dir}/{t.name}").select(F.lit(t.name).alias("table_name"), "line"))
    return reduce(DataFrame.unionByName, lines)
