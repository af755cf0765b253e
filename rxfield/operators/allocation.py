"""How many representatives each territory should get, beside the effort it gets now."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxfield.operators.insights import territory_realignment


def rep_allocation(territories: DataFrame, sales_reps: DataFrame, sales: DataFrame) -> DataFrame:
    """Shares out all representatives in proportion to unrealised potential, by largest remainders.

    A territory's weight is its potential revenue less its sales, if positive. Quotas are
    worked out in whole cents, so they are exact and the proposed representatives always
    add up. What a territory gets now follows from where each representative's sales are.
    Territories are a dimension of fixed size, so ranking them in one window is bounded.
    """
    pairs = (
        sales.join(territories.select("territory_id"), "territory_id", "left_semi")
        .join(sales_reps.select("sales_rep_id"), "sales_rep_id", "left_semi")
        .groupBy("sales_rep_id", "territory_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    effort = F.col("n") / F.sum("n").over(Window.partitionBy("sales_rep_id"))
    now = pairs.withColumn("effort", effort).groupBy("territory_id").agg(F.sum("effort").alias("current_reps"))

    reps = sales_reps.count()
    everywhere = Window.partitionBy()
    cents = F.coalesce(F.greatest(F.col("revenue_gap"), F.lit(0)), F.lit(0)) * 100
    weighed = (
        territory_realignment(territories, sales)
        .select("territory_id", cents.cast("decimal(20,0)").alias("weight"))
        .withColumn("all", F.sum("weight").over(everywhere).cast("decimal(25,0)"))
        .withColumn("share", (F.col("weight") * F.lit(reps).cast("decimal(12,0)")).cast("decimal(38,0)"))
        .withColumns({"whole": F.expr("if(all > 0, share div all, null)"), "rest": F.expr("if(all > 0, share % all, null)")})
        .withColumn("left", F.lit(reps) - F.sum("whole").over(everywhere))
        .withColumn("place", F.row_number().over(Window.orderBy(F.desc("rest"), "territory_id")))
    )
    proposed = (F.col("whole") + (F.col("place") <= F.col("left")).cast("int")).cast("bigint")
    return (
        weighed.withColumn("proposed_reps", proposed)
        .join(now, "territory_id", "left")
        .withColumn("current_reps", F.coalesce("current_reps", F.lit(0.0)))
        .select(
            "territory_id", "current_reps", "proposed_reps",
            (F.col("proposed_reps") - F.col("current_reps")).alias("rep_change"),
        )
    )


REP_ALLOCATION_SQL = """
WITH s AS (SELECT territory_id, sum(sale_amount) AS total FROM sales_data GROUP BY 1),
     w AS (SELECT territory_id, CAST(greatest(coalesce(potential_revenue - coalesce(total, 0), 0), 0) * 100 AS HUGEINT) AS w
           FROM territories LEFT JOIN s USING (territory_id)),
     q AS (SELECT territory_id, w * (SELECT count(*) FROM sales_reps) AS share,
                  CAST((SELECT sum(w) FROM w) AS HUGEINT) AS a FROM w),
     p AS (SELECT territory_id, CASE WHEN a > 0 THEN share // a END AS whole, CASE WHEN a > 0 THEN share % a END AS rest FROM q),
     r AS (SELECT *, row_number() OVER (ORDER BY rest DESC, territory_id) AS place,
                  (SELECT count(*) FROM sales_reps) - sum(whole) OVER () AS open FROM p),
     c AS (SELECT sales_rep_id, territory_id, count(*) AS n FROM sales_data
           WHERE sales_rep_id IN (SELECT sales_rep_id FROM sales_reps)
             AND territory_id IN (SELECT territory_id FROM territories) GROUP BY 1, 2),
     e AS (SELECT territory_id, n / sum(n) OVER (PARTITION BY sales_rep_id) AS effort FROM c),
     n AS (SELECT territory_id, sum(effort) AS current_reps FROM e GROUP BY 1)
SELECT territory_id, coalesce(current_reps, 0) AS current_reps,
       CAST(whole + CASE WHEN place <= open THEN 1 ELSE 0 END AS BIGINT) AS proposed_reps,
       whole + CASE WHEN place <= open THEN 1 ELSE 0 END - coalesce(current_reps, 0) AS rep_change
FROM r LEFT JOIN n USING (territory_id)
"""
