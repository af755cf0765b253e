"""Loading row by row: every valid row into the targets, the others into quarantine with a reason.

Tables load parents first, and a row counts as an orphan if the row it refers to was not
itself loaded. So a rejected territory takes its HCPs with it, and those their sales. Each
table is judged once and written with its verdicts; the target, the quarantine and the keys that
its children are checked against are read from there.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxfield.functions.nulls import nan_to_null
from rxfield.operators.keys import number_in_order
from rxfield.operators.quality import null_flag, type_flag, with_orphan_flag
from rxfield.plans.load import TargetStore, dependency_levels, read_batch
from rxfield.schemas import TABLES, TableSpec
from rxfield.session import new_run_dir

REASONS = ["missing_required", "oversize", "orphan_key", "conflicting_key"]

REPORT_SCHEMA = "table_name string, raw_rows bigint, repeats bigint, " + ", ".join(
    f"{r} bigint" for r in [*REASONS, "loaded_rows"]
)


def judged_rows(batch: DataFrame, spec: TableSpec, loaded_keys: dict[str, DataFrame]) -> DataFrame:
    """The distinct rows of a batch, with the first ``reason`` not to load them, or NULL.

    Rows of a table without a key of its own are kept as often as they occur.
    """
    key = spec.primary_key
    rows = batch.distinct() if key else batch
    references = [(fk.column, loaded_keys[fk.parent]) for fk in spec.foreign_keys]
    flagged = with_orphan_flag(rows, references)
    if key:
        # Rows are counted for each key before the join, so a key with many versions stays spread out.
        conflicts = rows.groupBy(key).count().where("count > 1").select(key, F.lit(True).alias("_conflict"))
        flagged = flagged.join(conflicts, key, "left")
    else:
        flagged = flagged.withColumn("_conflict", F.lit(None).cast("boolean"))
    verdicts = zip(REASONS, [null_flag(spec), type_flag(spec), F.col("_orphan"), F.col("_conflict")])
    reason = F.coalesce(*[F.when(flag, F.lit(name)) for name, flag in verdicts])
    return flagged.select(*batch.columns, reason.alias("reason"))


def load_valid_rows(store: TargetStore, spec: TableSpec, batch: DataFrame, root: str, keys: dict) -> tuple:
    """Loads one table's valid rows, writes the others to quarantine, and returns its report row.

    Adds the loaded keys to ``keys`` for the tables that refer to them.
    """
    path = f"{root}/judged/{spec.name}"
    judged_rows(nan_to_null(batch), spec, keys).write.parquet(path)
    judged = store.spark.read.parquet(path)
    counts = {r["reason"]: r["count"] for r in judged.groupBy("reason").count().collect()}
    valid = judged.where("reason is null").drop("reason")
    if spec.primary_key:
        keys[spec.name] = valid.select(spec.primary_key)
    if spec.generated_key:
        valid = number_in_order(valid, spec.generated_key)
    store.append(spec, valid, counts.get(None, 0))
    rejected = judged.where("reason is not null").select(*spec.column_names, "reason")
    rejected.write.parquet(f"{root}/quarantine/{spec.name}")
    raw, distinct = batch.count(), sum(counts.values())
    return (spec.name, raw, raw - distinct, *(counts.get(r, 0) for r in [*REASONS, None]))


def clean_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Loads all valid rows of a folder's tables into empty targets; counts each table's outcomes.

    The targets are under ``root``/targets and the other rows, with their reason, under
    ``root``/quarantine. By default ``root`` is a new folder in the shared one.
    """
    root = root or new_run_dir(spark, "clean_load")
    store, keys, rows = TargetStore(spark, f"{root}/targets"), {}, {}
    for level in dependency_levels(list(TABLES)):
        with ThreadPoolExecutor(max_workers=len(level)) as pool:
            tables = [TABLES[i] for i in level]
            jobs = [pool.submit(load_valid_rows, store, t, read_batch(spark, tables_dir, t), root, keys) for t in tables]
            rows.update({t.name: job.result() for t, job in zip(tables, jobs)})
    return spark.createDataFrame([rows[t.name] for t in TABLES], REPORT_SCHEMA)


def _judged_sql(spec: TableSpec) -> str:
    """A table's rows with their reason, as ``judged_<table>``; needs those of its parents."""
    key = spec.primary_key
    nulls = " OR ".join(f"{c} IS NULL" for c in spec.required) or "FALSE"
    sizes = [f"length({c}) > {n}" for c, n in spec.text_limits] + [f"abs({c}) >= {b}" for c, _, b in spec.narrowed]
    orphans = " OR ".join(
        f"({fk.column} IS NOT NULL AND {fk.column} NOT IN "
        f"(SELECT {fk.parent_column} FROM judged_{fk.parent} WHERE reason IS NULL))"
        for fk in spec.foreign_keys
    )
    conflict = f"count(*) OVER (PARTITION BY {key}) > 1" if key else "FALSE"
    return (
        f"judged_{spec.name} AS MATERIALIZED (SELECT *, CASE WHEN {nulls} THEN 'missing_required' "
        f"WHEN {' OR '.join(sizes) or 'FALSE'} THEN 'oversize' WHEN {orphans or 'FALSE'} THEN 'orphan_key' "
        f"WHEN {conflict} THEN 'conflicting_key' END AS reason "
        f"FROM (SELECT {'DISTINCT' if key else ''} * FROM {spec.name}))"
    )


def _report_sql(spec: TableSpec) -> str:
    counts = ", ".join(f"count(*) FILTER (WHERE reason = '{r}') AS {r}" for r in REASONS)
    raw = f"(SELECT count(*) FROM {spec.name})"
    return (
        f"SELECT '{spec.name}' AS table_name, {raw} AS raw_rows, {raw} - count(*) AS repeats, {counts}, "
        f"count(*) FILTER (WHERE reason IS NULL) AS loaded_rows FROM judged_{spec.name}"
    )


CLEAN_LOAD_SQL = (
    f"WITH {', '.join(_judged_sql(t) for t in TABLES)} {' UNION ALL '.join(_report_sql(t) for t in TABLES)}"
)
