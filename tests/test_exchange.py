"""Row-by-row loading, one spelling for each category, and text lines that can be read back."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rxfield.operators import conform
from rxfield.plans import cleaning, exchange
from rxfield.plans.load import TargetStore
from rxfield.schemas import SPECS, TABLES
from rxfield.sinks import text_lines
from rxfield.sources.tables import read_table
from tests.conftest import duck_for
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def loaded(spark, odd, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("clean"))
    return root, cleaning.clean_load(spark, odd, root).collect()


def test_clean_load_counts_match_sql(loaded, odd):
    assert sorted(map(tuple, loaded[1])) == sorted(duck_for(odd).execute(cleaning.CLEAN_LOAD_SQL).fetchall())


def test_loaded_and_quarantined_rows_are_written(spark, loaded, odd):
    root, report = loaded
    store = TargetStore(spark, f"{root}/targets")
    for r in report:
        spec = SPECS[r["table_name"]]
        rows, rejected = store.read(spec), spark.read.parquet(f"{root}/quarantine/{spec.name}")
        assert rows.count() == r["loaded_rows"]
        counts = {c["reason"]: c["count"] for c in rejected.groupBy("reason").count().collect()}
        assert counts == {k: r[k] for k in cleaning.REASONS if r[k]}
        # No loaded row refers to one that was left out.
        for fk in spec.foreign_keys:
            parents = store.read(SPECS[fk.parent]).select(F.col(fk.parent_column).alias(fk.column))
            assert rows.where(F.col(fk.column).isNotNull()).join(parents, fk.column, "left_anti").count() == 0


def test_milestones_are_numbered_in_stored_order_without_gaps(spark, tmp_path):
    # Milestones made up for the test; every third has an impact that is too large.
    ms = SPECS["journey_milestones"]
    for t in TABLES:
        spark.createDataFrame([], t.schema).write.parquet(f"{tmp_path}/{t.name}.parquet")
    rows = spark.range(30).select(
        F.lit(None).cast("long").alias("patient_segment_id"), F.concat(F.lit("m"), "id").alias("milestone_type"),
        F.col("id").cast("int").alias("average_days_to_milestone"),
        F.when(F.col("id") % 3 == 0, 1000).otherwise(1).cast("decimal(7,2)").alias("impact_on_sales_potential"))
    rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{ms.name}.parquet")
    cleaning.clean_load(spark, str(tmp_path), f"{tmp_path}/out")
    got = TargetStore(spark, f"{tmp_path}/out/targets").read(ms).orderBy("milestone_id").collect()
    assert [r["milestone_id"] for r in got] == list(range(1, 21))
    assert [r["average_days_to_milestone"] for r in got] == [i for i in range(30) if i % 3]


def test_conformed_tables_change_only_in_spelling_and_only_once(spark, odd, tmp_path):
    first = exchange.conformed_categories(spark, odd, f"{tmp_path}/a")
    assert_same_rows(first, duck_for(odd).execute(conform.CONFORMED_CATEGORIES_SQL).fetchall())
    for name in ("sales_data",):
        read_table(spark, odd, name).write.parquet(f"{tmp_path}/a/{name}.parquet")
    again = exchange.conformed_categories(spark, f"{tmp_path}/a", f"{tmp_path}/b")
    assert again.where("stored_value != preferred_value").count() == 0
    columns = dict.fromkeys(t for t, _ in conform.CATEGORY_COLUMNS)
    for name in columns:
        same = [F.lower(F.trim(c)).alias(c) if (name, c) in conform.CATEGORY_COLUMNS else c for c in SPECS[name].column_names]
        before, after = (read_table(spark, d, name).select(*same) for d in (odd, f"{tmp_path}/a"))
        assert before.exceptAll(after).count() == after.exceptAll(before).count() == 0


def test_exported_lines_read_back_as_the_stored_rows(spark, odd, tmp_path):
    lines = exchange.database_export(spark, odd, f"{tmp_path}/out")
    for t in TABLES:
        rows = read_table(spark, odd, t.name)
        back = text_lines.from_lines(text_lines.read_lines(spark, f"{tmp_path}/out/{t.name}"), t.schema)
        assert rows.exceptAll(back).count() == back.exceptAll(rows).count() == 0
        assert lines.where(F.col("table_name") == t.name).count() == rows.count()


def test_text_with_separators_and_escapes_survives(spark, tmp_path):
    # Corrupted names made up for the test.
    names = ["", None, "\\N", "\\", "a\tb", "a\\tb", "\\\n", "\\\\r\r\n", " é \x85 ", '"x"', "\\\\\\"]
    table = spark.createDataFrame(list(enumerate(names)), "id long, name string")
    text_lines.write_lines(table, f"{tmp_path}/lines")
    lines = text_lines.read_lines(spark, f"{tmp_path}/lines")
    assert lines.count() == len(names)
    assert sorted(map(tuple, text_lines.from_lines(lines, table.schema).collect())) == list(enumerate(names))
    (line,) = text_lines.to_lines(table.where("id = 6")).collect()
    assert line["line"] == "6\t\\\\\\n"
