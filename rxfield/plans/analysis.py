"""The whole analysis in one run: enrichment, reports, engagement statistics and the forest.

The enriched table is written first and every report after it reads that written table,
so the joins run once (the forest's model table is built from it too); each output is
written as a table named after its job in a fresh run folder. A missing input table is
an error.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxfield.operators import engagement, forest, reports
from rxfield.plans.modelling import forest_run
from rxfield.plans.reporting import enriched
from rxfield.session import new_run_dir
from rxfield.sources.tables import SalesTables

OUTPUTS_SCHEMA = T.StructType(
    [T.StructField("output_name", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)


def run_analysis(spark: SparkSession, tables_dir: str, out_dir: str) -> list[tuple[str, int]]:
    """Runs every step, writing each output under ``out_dir``; returns (name, rows written).

    The enriched table is written first. The report chains and the forest chain then run
    as concurrent Spark jobs, since none reads another's output; the list comes back in a
    fixed order.
    """
    t = SalesTables(spark, tables_dir)
    counts: dict[str, int] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        path = f"{out_dir}/{name}"
        df.write.parquet(path)
        back = spark.read.parquet(path)
        counts[name] = back.count()
        return back

    wide = write("enriched_sales", enriched(t))

    def trend_and_areas() -> None:
        write("monthly_sales_trend", reports.monthly_sales_trend(wide))
        write("therapeutic_area_ranking", _area_ranking(wide))

    def engagement_chain() -> None:
        engagement_sales = write("hcp_engagement_sales", _engagement_from_wide(wide))
        points = write("engaged_hcps", reports.engaged_hcps(engagement_sales))
        write("engagement_correlation", engagement.engagement_correlation(points))
        write("engagement_trend", engagement.engagement_trend(points))

    def reps_chain() -> None:
        performance = write("rep_performance", reports.rep_performance(wide, t.sales_reps))
        write("top_reps", reports.top_reps(performance))

    def model_chain() -> None:
        run = forest_run(spark, tables_dir, enriched_table=wide)
        write("model_metrics", forest.regression_metrics(run.predictions))
        if run.model is None:
            importances = write("feature_importances", spark.createDataFrame([], forest.IMPORTANCE_SCHEMA))
        else:
            importances = write("feature_importances", forest.feature_importances(spark, run.model))
        write("top_features", forest.top_features(importances))
        lo_hi = reports.target_range(wide).first()
        write("actual_vs_predicted", forest.actual_vs_predicted(run.predictions, (lo_hi[0], lo_hi[1])))

    chains = [model_chain, trend_and_areas, engagement_chain, reps_chain]
    with ThreadPoolExecutor(max_workers=len(chains)) as pool:
        for future in [pool.submit(chain) for chain in chains]:
            future.result()
    return [(name, counts[name]) for name in OUTPUTS]


OUTPUTS = [
    "enriched_sales",
    "monthly_sales_trend",
    "therapeutic_area_ranking",
    "hcp_engagement_sales",
    "engaged_hcps",
    "engagement_correlation",
    "engagement_trend",
    "rep_performance",
    "top_reps",
    "model_metrics",
    "feature_importances",
    "top_features",
    "actual_vs_predicted",
]


def _area_ranking(wide: DataFrame) -> DataFrame:
    """Area ranking from the enriched table, where the area is already zero-filled."""
    totals = wide.groupBy("therapeutic_area").agg(reports.money_sum().alias("total_sales"))
    order = Window.orderBy(F.desc("total_sales"), F.asc("therapeutic_area"))
    return totals.select(
        F.row_number().over(order).alias("sales_rank"), "therapeutic_area", "total_sales"
    ).orderBy("sales_rank")


def _engagement_from_wide(wide: DataFrame) -> DataFrame:
    """Per HCP of the enriched table: total sales and the interaction count it carries."""
    return wide.groupBy("hcp_id").agg(
        reports.money_sum().alias("total_sales"),
        F.max("total_interactions").cast("bigint").alias("total_interactions"),
    )


def full_analysis_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the analysis into a fresh folder and lists each output with its row count."""
    out_dir = new_run_dir(spark, "full_analysis_run")
    return spark.createDataFrame(run_analysis(spark, tables_dir, out_dir), OUTPUTS_SCHEMA)
