"""Jobs see the tables as they are now: changed inputs, stored columns, empty targets."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F
from rxfield.operators.keys import holdout_size
from rxfield.plans import load, modelling, quality
from rxfield.schemas import TABLES


@pytest.fixture
def tables(spark, sf001, tmp_path):
    """A copy of the tables in which sales are a folder that takes more files."""
    for t in TABLES:
        if t.name != "sales_data":
            shutil.copy(f"{sf001}/{t.name}.parquet", tmp_path / f"{t.name}.parquet")
    sales = spark.read.parquet(f"{sf001}/sales_data.parquet").where("sale_id <= 200")
    sales.write.parquet(str(tmp_path / "sales_data.parquet"))
    return tmp_path, sales


def test_training_partitions_follow_the_rows():
    sizes = [modelling.training_partitions(n) for n in (1, 10**6, 10**8, 10**10)]
    assert sizes == sorted(sizes) and sizes[0] == 32 and sizes[-1] == 10_000


def test_shapes_count_the_stored_columns(spark, tables):
    folder, sales = tables
    other = str(folder / "more")
    shutil.copytree(folder, other, ignore=shutil.ignore_patterns("more", "sales_data.parquet"))
    sales.withColumn("extra", F.lit(1)).write.parquet(f"{other}/sales_data.parquet")
    shapes = {r["table_name"]: r["column_count"] for r in quality.table_shapes(spark, other).collect()}
    assert shapes["sales_data"] == 8


def test_reset_targets_are_empty_and_take_rows(spark, tmp_path):
    store = load.TargetStore(spark, str(tmp_path))
    columns = load.reset_targets(store)
    assert len({c[0] for c in columns}) == 8
    assert ("patient_journey_milestones", 1, "milestone_id", "bigint", None, True, None) in columns
    for t in TABLES:
        assert store.read(t).count() == 0
    store.append(TABLES[0], spark.createDataFrame([(1, "a", "b", None)], TABLES[0].schema), 1)
    assert store.read(TABLES[0]).count() == 1
