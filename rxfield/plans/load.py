"""Loading raw batches into target tables, each batch whole or not at all.

Each target is an append-only committed folder (:class:`rxfield.sinks.CommittedFolder`):
an accepted batch is one new part, visible only once its commit record is written after
its files, so a job that dies mid-write leaves nothing a reader would see, and a rejected
batch never writes at all. Each batch is checked before it is written: keys repeated in the batch or already
in the target, references missing from the parent target as loaded so far, NULLs in
required columns and values over their declared size. Parents load before children,
and a rejection does not stop the tables after it.

Limits: one writer per target at a time; the commit record is one small file, so its
write is as atomic as the file system's rename.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxfield.functions.nulls import nan_to_null
from rxfield.operators.keys import number_in_stored_order
from rxfield.operators.quality import rule_counts
from rxfield.schemas import SPECS, TABLES, TableSpec
from rxfield.session import new_run_dir
from rxfield.sinks.committed import CommittedFolder
from rxfield.sources import tables as src

log = logging.getLogger(__name__)

LOAD_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("batch_rows", T.LongType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("loaded_rows", T.LongType(), False),
        T.StructField("pk_violations", T.LongType(), False),
        T.StructField("fk_violations", T.LongType(), False),
        T.StructField("null_violations", T.LongType(), False),
        T.StructField("type_violations", T.LongType(), False),
    ]
)

@dataclass
class TargetStore:
    """The target tables under one root folder, each an append-only committed folder."""

    spark: SparkSession
    root: str

    def folder(self, spec: TableSpec) -> CommittedFolder:
        return CommittedFolder(self.spark, f"{self.root}/{spec.target_name}")

    def read(self, spec: TableSpec) -> DataFrame:
        """Committed rows of a target, with its declared target schema."""
        return self.folder(spec).read(spec.target_schema).drop("_part")

    def clear(self, spec: TableSpec) -> None:
        """Empties a target, or creates it empty."""
        self.folder(spec).clear()

    def append(self, spec: TableSpec, batch: DataFrame, rows: int) -> str:
        """Writes a batch, by column name and declared type, as a new committed load."""
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.target_schema.fields]
        load_id = f"load-{uuid.uuid4().hex[:16]}"
        self.folder(spec).write(batch.select(*cols), load_id, rows)
        return load_id


def read_batch(spark: SparkSession, tables_dir: str, spec: TableSpec) -> DataFrame:
    """A raw batch with its declared schema; keyless tables keep each row's stored position."""
    if spec.generated_key:
        return src.read_with_position(spark, tables_dir, spec.name)
    return src.read_table(spark, tables_dir, spec.name)


def load_batch(store: TargetStore, spec: TableSpec, batch: DataFrame) -> tuple:
    """Checks one batch against the targets and appends it if clean; returns its report row."""
    batch = nan_to_null(batch)
    parents = {}
    for fk in spec.foreign_keys:
        parent = SPECS[fk.parent]
        parents[fk.parent] = store.read(parent).select(parent.primary_key)
    existing = store.read(spec).select(spec.primary_key) if spec.primary_key else None
    c = rule_counts(batch, spec, parents, existing).first()
    n = int(c["n_rows"])
    counts = (int(c["pk_violations"]), int(c["fk_violations"]), int(c["null_violations"]), int(c["type_violations"]))
    if n == 0:
        return (spec.name, 0, "skipped", 0, *counts)
    if any(counts):
        log.warning("batch %s rejected: %s", spec.name, dict(zip(("pk", "fk", "null", "type"), counts)))
        return (spec.name, n, "rejected", 0, *counts)
    out = batch
    if spec.generated_key:
        top = store.read(spec).agg(F.max(spec.generated_key)).first()[0] or 0
        out = number_in_stored_order(batch, int(top), name=spec.generated_key)
    store.append(spec, out, n)
    return (spec.name, n, "loaded", n, *counts)


def dependency_levels(specs: list[TableSpec]) -> list[list[int]]:
    """Positions of ``specs`` grouped so that every batch comes after the batches it references.

    Batches in one level reference none of each other, so they can be checked and
    written at the same time; a level starts only when the levels before it are done.
    """
    def related(a: TableSpec, b: TableSpec) -> bool:
        return any(fk.parent == b.name for fk in a.foreign_keys) or any(fk.parent == a.name for fk in b.foreign_keys)

    level: dict[int, int] = {}
    for i, s in enumerate(specs):
        # Any earlier batch this one references, or that references it, keeps its order.
        earlier = [j for j in range(i) if related(s, specs[j])]
        level[i] = 1 + max((level[j] for j in earlier), default=-1)
    return [[i for i in range(len(specs)) if level[i] == k] for k in range(max(level.values(), default=-1) + 1)]


def load_batches(
    spark: SparkSession,
    store: TargetStore,
    batches: list[tuple[TableSpec, DataFrame]],
    *,
    concurrent: bool = True,
) -> DataFrame:
    """Loads batches parents first and reports each, in the given order.

    Batches of one dependency level run as concurrent Spark jobs; the outcome is the
    same as loading them one by one, since none of them references another.
    """
    specs = [spec for spec, _ in batches]
    rows: list[tuple | None] = [None] * len(batches)
    for level in dependency_levels(specs):
        if concurrent and len(level) > 1:
            with ThreadPoolExecutor(max_workers=len(level)) as pool:
                done = {i: pool.submit(load_batch, store, *batches[i]) for i in level}
                for i, future in done.items():
                    rows[i] = future.result()
        else:
            for i in level:
                rows[i] = load_batch(store, *batches[i])
    return spark.createDataFrame(rows, LOAD_REPORT_SCHEMA)


def load_folder(
    spark: SparkSession, store: TargetStore, tables_dir: str, names: list[str] | None = None
) -> DataFrame:
    specs = [t for t in TABLES if names is None or t.name in names]
    return load_batches(spark, store, [(s, read_batch(spark, tables_dir, s)) for s in specs])


TARGET_COLUMNS_SCHEMA = (
    "table_name string, position int, column_name string, data_type string, "
    "max_length int, required boolean, parent_table string"
)


def reset_targets(store: TargetStore) -> list[tuple]:
    """Leaves every target of ``store`` typed and empty, whatever it held; returns a row for each column."""
    with ThreadPoolExecutor(max_workers=len(TABLES)) as pool:
        list(pool.map(store.clear, TABLES))
    rows = []
    for spec in TABLES:
        limits = dict(spec.text_limits)
        parents = {fk.column: SPECS[fk.parent].target_name for fk in spec.foreign_keys}
        for position, column in enumerate(spec.target_schema.fields, 1):
            name = column.name
            required = position == 1 or name in spec.required
            rows.append(
                (spec.target_name, position, name, column.dataType.simpleString(),
                 limits.get(name), required, parents.get(name))
            )
    return rows


def schema_reset(spark: SparkSession, targets_root: str) -> DataFrame:
    """Sets up the eight targets under a folder anew, typed and empty, so that a load can start over."""
    return spark.createDataFrame(reset_targets(TargetStore(spark, targets_root)), TARGET_COLUMNS_SCHEMA)


def load_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the eight raw tables into fresh, empty targets."""
    store = TargetStore(spark, f"{new_run_dir(spark, 'load_tables')}/targets")
    return load_folder(spark, store, tables_dir)


def load_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the tables once, then again over the same targets, and reports the second run."""
    store = TargetStore(spark, f"{new_run_dir(spark, 'load_rerun')}/targets")
    load_folder(spark, store, tables_dir)
    return load_folder(spark, store, tables_dir)


GROWING_TABLES = ["sales_reps", "hcps", "sales_data", "hcp_interactions", "patient_segments", "journey_milestones"]


def incremental_load(spark: SparkSession, targets_root: str, block_dir: str) -> DataFrame:
    """Appends a further block of the six growing tables to targets that hold earlier blocks."""
    return load_folder(spark, TargetStore(spark, targets_root), block_dir, GROWING_TABLES)
