"""Category codes, model table, exact hold-out, forest properties and metrics."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rxfield.operators import  keys
from rxfield.plans import modelling


@pytest.mark.parametrize("n", [0, 1, 4, 5, 7, 10, 15, 1001])
def test_exact_holdout_size(spark, n):
    df = spark.range(n).select(F.col("id").alias("sale_id"), (F.col("id") % 3).cast("double").alias("label"))
    got = keys.exact_holdout(df)
    assert got.count() == n
    assert got.where("is_test").count() == keys.holdout_size(n)


def test_holdout_repeats_across_partitionings(spark):
    rows = [(i % 50, float(i % 7)) for i in range(400)]  # with exact repeats
    df = spark.createDataFrame(rows, "sale_id bigint, label double")
    a = keys.exact_holdout(df.repartition(1)).where("is_test").groupBy("sale_id", "label").count()
    b = keys.exact_holdout(df.repartition(7)).where("is_test").groupBy("sale_id", "label").count()
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.agg(F.sum("count")).first()[0] == 80


@pytest.mark.parametrize("copies,others", [(1000, 0), (500, 500), (300, 700)])
def test_holdout_with_a_huge_group_of_copies(spark, tmp_path, copies, others):
    # One repeated row holds a large share of the table; with no other rows the cut
    # necessarily falls inside that group of copies.
    rows = [(7, 1.0)] * copies + [(i, float(i % 5)) for i in range(others)]
    path = str(tmp_path / "t")
    spark.createDataFrame(rows, "sale_id bigint, label double").repartition(6).write.parquet(path)
    table = spark.read.parquet(path).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    got = keys.exact_holdout(table, position=("_file", "_row")).drop("_file", "_row")
    assert got.count() == 1000
    assert got.where("is_test").count() == 200
    again = keys.exact_holdout(spark.createDataFrame(rows, "sale_id bigint, label double").repartition(3))
    a = sorted(map(tuple, got.where("is_test").groupBy("sale_id", "label").count().collect()))
    b = sorted(map(tuple, again.where("is_test").groupBy("sale_id", "label").count().collect()))
    assert a == b


def test_empty_sales_skip_training(spark, odd, tmp_path):
    # A folder whose sales table has no rows: every model job returns typed, empty results.
    from rxfield.sources.tables import read_table
    from rxfield.schemas import TABLES

    folder = tmp_path / "tables"
    for t in TABLES:
        df = read_table(spark, odd, t.name)
        (df.limit(0) if t.name == "sales_data" else df).write.parquet(str(folder / f"{t.name}.parquet"))
    run = modelling.sale_amount_model(spark, str(folder)).first()
    assert run["train_rows"] == 0 and run["test_rows"] == 0 and run["r2"] is None
    assert modelling.feature_importances(spark, str(folder)).count() == 0
    assert modelling.forest_predictions(spark, str(folder)).count() == 0


@pytest.mark.parametrize("bits", [1, 3, 12])
def test_holdout_exact_for_any_bucket_size(spark, bits):
    df = spark.range(1000).select(F.col("id").alias("sale_id"), (F.col("id") % 13).cast("double").alias("label"))
    got = keys.exact_holdout(df, bucket_bits=bits)
    assert got.count() == 1000 and got.where("is_test").count() == 200
    ids = {r[0] for r in got.where("is_test").select("sale_id").collect()}
    ref = {r[0] for r in keys.exact_holdout(df, bucket_bits=8).where("is_test").select("sale_id").collect()}
    assert ids == ref


def test_bucket_bits_are_bounded():
    assert keys.bucket_bits_for(0) == keys.MIN_BUCKET_BITS
    assert keys.bucket_bits_for(300_000) == 9
    assert keys.bucket_bits_for(10**12) == keys.MAX_BUCKET_BITS
