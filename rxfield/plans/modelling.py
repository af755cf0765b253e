"""Model jobs: category codes, the model table, the exact hold-out, the forest and its outputs.

One forest run writes the model table, fits the forest on the
training rows, saves the model and writes the test predictions, all in a fresh folder
under the shared folder. The written tables cut the lineage, so scoring and metrics
never recompute the enrichment. Jobs that train always fit. Jobs that only read a forest
(metrics, importances, predictions) reuse the application's last one for the same
settings, as long as no input file has changed since.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxfield.operators import features, forest, keys, reports
from rxfield.operators.forest import ForestParams
from rxfield.operators.trees import Forest
from rxfield.plans.reporting import enriched
from rxfield.schemas import TABLES
from rxfield.session import new_run_dir
from rxfield.sources.tables import SalesTables, table_path

TEST_SHARE = 0.2
SPLIT_SEED = 42

training_partitions = forest.training_partitions


def category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    dims = {"products": t.products, "territories": t.territories, "hcps": t.hcps}
    return features.category_codes(t.sales, dims)


def _model_table(t: SalesTables) -> DataFrame:
    dims = {"products": t.products, "territories": t.territories, "hcps": t.hcps}
    return features.model_features(enriched(t), features.category_codes(t.sales, dims))


def model_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model_table(SalesTables(spark, tables_dir))


def _split(table: DataFrame) -> DataFrame:
    """The exact hold-out of a written model table, using each row's stored position."""
    positioned = table.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    split = keys.exact_holdout(positioned, share=TEST_SHARE, seed=SPLIT_SEED, position=("_file", "_row"))
    return split.drop("_file", "_row")


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sale_id, label and is_test for every model row; exactly ceil(n/5) rows are held out."""
    out = f"{new_run_dir(spark, 'train_test_split')}/model_table"
    _model_table(SalesTables(spark, tables_dir)).write.parquet(out)
    return _split(spark.read.parquet(out)).select("sale_id", "label", "is_test")


@dataclass
class ForestRun:
    """One fitted forest and its outputs; ``model`` is None when there were no training rows."""

    run_dir: str
    params: ForestParams
    split: DataFrame
    model: Forest | None
    predictions: DataFrame
    train_rows: int
    test_rows: int


_RUNS: dict[tuple, tuple[tuple, ForestRun]] = {}
_LOCK = threading.Lock()


def _app_id(spark: SparkSession) -> str:
    try:
        return spark.sparkContext.applicationId
    except Exception:
        return str(id(spark))


def input_state(spark: SparkSession, tables_dir: str) -> tuple:
    """Number, size and a hash of the names and times of the files behind a folder's tables.

    Only file listings are read. The state differs as soon as a file is added, removed or rewritten.
    """
    paths = [table_path(tables_dir, t.name) for t in TABLES]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count("*"), F.sum("length"), F.sum(each)).first())


def forest_run(
    spark: SparkSession,
    tables_dir: str,
    params: ForestParams = ForestParams(),
    enriched_table: DataFrame | None = None,
    fresh: bool = False,
) -> ForestRun:
    """The forest for a folder of tables, fitted on their present rows.

    With ``fresh`` it is always fitted. Otherwise this application's last forest for the
    folder and settings is used if the input files are still the same.

    ``enriched_table`` may pass the already written enriched sales of the same folder,
    so the model table is built from it instead of enriching again; it implies ``fresh``.
    """
    key = (_app_id(spark), tables_dir, params)
    with _LOCK:
        state = input_state(spark, tables_dir)
        known, run = _RUNS.get(key, (None, None))
        if fresh or enriched_table is not None or known != state:
            run = _fit(spark, tables_dir, params, enriched_table)
            # Only the latest forest is kept: each holds its trees in the driver's memory.
            _RUNS.clear()
            _RUNS[key] = state, run
        return run


def _fit(
    spark: SparkSession, tables_dir: str, params: ForestParams, enriched_table: DataFrame | None
) -> ForestRun:
    run_dir = new_run_dir(spark, "sale_amount_model")
    table_path = f"{run_dir}/model_table"
    if enriched_table is None:
        table = _model_table(SalesTables(spark, tables_dir))
    else:
        table = features.model_features(enriched_table, features.category_codes_of_enriched(enriched_table))
    table.write.parquet(table_path)
    written = spark.read.parquet(table_path)
    # A row's side follows from its values, so the flag is not written.
    split = _split(written)
    rows = written.count()
    test_rows = keys.holdout_size(rows, TEST_SHARE)
    train_rows = rows - test_rows
    if train_rows == 0:
        # Nothing to learn from: no forest, and typed empty predictions.
        empty = spark.createDataFrame([], forest.PREDICTION_SCHEMA)
        return ForestRun(run_dir, params, split, None, empty, 0, test_rows)
    test = split.where(F.col("is_test"))
    model = forest.fit_forest(split.where(~F.col("is_test")), params)
    forest.save_forest(spark, model, f"{run_dir}/forest")
    pred_path = f"{run_dir}/predictions"
    forest.predict(model, test).write.parquet(pred_path)
    return ForestRun(run_dir, params, split, model, spark.read.parquet(pred_path), train_rows, test_rows)


def forest_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row describing the fitted forest and where it is saved."""
    run = forest_run(spark, tables_dir, fresh=True)
    if run.model is None:
        return spark.createDataFrame([], forest.FOREST_SUMMARY_SCHEMA)
    rows = forest.forest_summary(run.model, run.params, run.train_rows, f"{run.run_dir}/forest")
    return spark.createDataFrame(rows, forest.FOREST_SUMMARY_SCHEMA)


def forest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forest_run(spark, tables_dir).predictions


def model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forest.regression_metrics(forest_run(spark, tables_dir).predictions)


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = forest_run(spark, tables_dir).model
    if model is None:
        return spark.createDataFrame([], forest.IMPORTANCE_SCHEMA)
    return forest.feature_importances(spark, model)


def top_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forest.top_features(feature_importances(spark, tables_dir))


def _amount_range(spark: SparkSession, tables_dir: str) -> tuple:
    row = reports.target_range(SalesTables(spark, tables_dir).sales).first()
    return row["min_amount"], row["max_amount"]


def actual_vs_predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = forest_run(spark, tables_dir)
    return forest.actual_vs_predicted(run.predictions, _amount_range(spark, tables_dir))


def sale_amount_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and evaluate end to end: one row of split sizes and held-out metrics."""
    run = forest_run(spark, tables_dir, fresh=True)
    metrics = forest.regression_metrics(run.predictions)
    return metrics.select(
        F.lit(run.train_rows).cast("bigint").alias("train_rows"),
        F.col("n_test").alias("test_rows"),
        "mse",
        "rmse",
        "r2",
    )


def territory_mean_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forest.territory_mean_baseline(SalesTables(spark, tables_dir).sales)
