"""Whole-batch loading: rule counts, parent order, untouched targets on rejection, reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rxfield.plans import load
from rxfield.schemas import SPECS, TABLES
from tests.conftest import duck_for


def _expected_first_load(con):
    """Rule counts of a first load into empty targets, computed independently in DuckDB."""
    loaded: set[str] = set()
    rows = []
    for t in TABLES:
        n = con.execute(f"SELECT count(*) FROM {t.name}").fetchone()[0]
        pk = 0
        if t.primary_key:
            pk = con.execute(
                f"SELECT coalesce(sum(c), 0) FROM (SELECT {t.primary_key} k, count(*) c FROM {t.name} GROUP BY 1) "
                f"WHERE c > 1 OR k IS NULL"
            ).fetchone()[0]
        conds = []
        for fk in t.foreign_keys:
            if fk.parent in loaded:
                conds.append(f"({fk.column} IS NOT NULL AND {fk.column} NOT IN (SELECT {fk.parent_column} FROM {fk.parent}))")
            else:
                conds.append(f"{fk.column} IS NOT NULL")
        fk = con.execute(f"SELECT count(*) FROM {t.name} WHERE {' OR '.join(conds) or 'FALSE'}").fetchone()[0]
        nulls = " OR ".join(f"{c} IS NULL" for c in t.required) or "FALSE"
        nl = con.execute(f"SELECT count(*) FROM {t.name} WHERE {nulls}").fetchone()[0]
        sizes = [f"length({c}) > {k}" for c, k in t.text_limits] + [f"abs({c}) >= {b}" for c, _, b in t.narrowed]
        ty = con.execute(f"SELECT count(*) FROM {t.name} WHERE {' OR '.join(sizes) or 'FALSE'}").fetchone()[0]
        counts = (int(pk), int(fk), int(nl), int(ty))
        status = "skipped" if n == 0 else ("loaded" if not any(counts) else "rejected")
        if status == "loaded":
            loaded.add(t.name)
        rows.append((t.name, n, status, n if status == "loaded" else 0, *counts))
    return rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_first_load_matches_independent_counts(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = [tuple(r) for r in load.load_tables(spark, tables_dir).collect()]
    assert got == _expected_first_load(duck_for(tables_dir))


def test_rerun_rejects_loaded_keys_and_reappends_milestones(spark, sf001, tmp_path):
    store = load.TargetStore(spark, str(tmp_path / "targets"))
    first = {r["table_name"]: r for r in load.load_folder(spark, store, sf001).collect()}
    second = {r["table_name"]: r for r in load.load_folder(spark, store, sf001).collect()}
    for name, r in first.items():
        if name == "journey_milestones":
            continue
        if r["status"] == "loaded":
            assert second[name]["status"] == "rejected"
            assert second[name]["pk_violations"] == r["batch_rows"]
        else:
            # Nothing of it was loaded, so the same faults are found again.
            assert second[name] == r
    ms = store.read(SPECS["journey_milestones"])
    if first["journey_milestones"]["status"] == "loaded" and second["journey_milestones"]["status"] == "loaded":
        n = first["journey_milestones"]["batch_rows"]
        ids = sorted(r[0] for r in ms.select("milestone_id").collect())
        assert ids == list(range(1, 2 * n + 1))
    for t in TABLES:
        if t.primary_key:
            dup = store.read(t).groupBy(t.primary_key).count().where("count > 1").count()
            assert dup == 0


def _fixture_store(spark, tmp_path):
    """Clean hand-made rows (invented for the test) loaded into fresh targets."""
    store = load.TargetStore(spark, str(tmp_path / "targets"))
    data = {
        "products": [(1, "Alpha Drug", "Oncology", None), (2, "Beta Drug", "Cardiology", None), (3, "Gamma Drug", None, None)],
        "territories": [(1, "T1", "North", 100000, 5000, 500000.0), (2, "T2", "South", 200000, 8000, 900000.5), (3, "T3", None, None, None, None)],
        "sales_reps": [(1, "Rep A", "North"), (2, "Rep B", "South"), (3, "Rep C", None), (4, "Rep D", "East")],
        "hcps": [(i, f"H{i}", "Oncologist", "City", "State", 1) for i in range(1, 7)],
    }
    batches = []
    for name, rows in data.items():
        spec = SPECS[name]
        df = spark.createDataFrame(rows, ", ".join(f"{c} {t.simpleString()}" for c, t in spec.columns)
                                   .replace("decimal(15,2)", "double"))
        df = df.select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns])
        batches.append((spec, df))
    report = load.load_batches(spark, store, batches).collect()
    assert all(r["status"] == "loaded" for r in report)
    return store


def _sale(spark, rows):
    spec = SPECS["sales_data"]
    df = spark.createDataFrame(rows, "sale_id bigint, product_id bigint, sales_rep_id bigint, territory_id bigint, "
                                     "hcp_id bigint, sale_amount double, sale_date string")
    return spec, df.select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns])


@pytest.mark.parametrize(
    "bad,rule",
    [
        ((1, 1, 1, 1, 1, 5.0, "2023-01-01"), "pk_violations"),
        ((9, 99, 1, 1, 1, 5.0, "2023-01-01"), "fk_violations"),
        ((9, 1, 1, 1, 1, None, "2023-01-01"), "null_violations"),
    ],
)
def test_bad_sale_batch_leaves_target_unchanged(spark, tmp_path, bad, rule):
    store = _fixture_store(spark, tmp_path)
    base = load.load_batches(spark, store, [_sale(spark, [(1, 1, 1, 1, 1, 100.0, "2023-01-01")])]).first()
    assert base["status"] == "loaded"
    before = sorted(map(tuple, store.read(SPECS["sales_data"]).collect()))
    r = load.load_batches(spark, store, [_sale(spark, [(2, 1, 1, 1, 1, 10.0, "2023-01-02"), bad])]).first()
    assert r["status"] == "rejected" and r[rule] >= 1 and r["loaded_rows"] == 0
    assert sorted(map(tuple, store.read(SPECS["sales_data"]).collect())) == before


def test_null_reference_is_accepted(spark, tmp_path):
    store = _fixture_store(spark, tmp_path)
    r = load.load_batches(spark, store, [_sale(spark, [(5, None, 1, None, None, 150.0, "2024-02-29")])]).first()
    assert r["status"] == "loaded" and r["loaded_rows"] == 1


def test_long_name_and_overflowing_impact_rejected(spark, tmp_path):
    store = _fixture_store(spark, tmp_path)
    spec = SPECS["products"]
    long_name = spark.createDataFrame([(7, "x" * 101, "Oncology", None)], "product_id bigint, product_name string, therapeutic_area string, launch_date date")
    r = load.load_batches(spark, store, [(spec, long_name)]).first()
    assert r["status"] == "rejected" and r["type_violations"] == 1
    ms = SPECS["journey_milestones"]
    seg = spark.createDataFrame([(1, 1, "Diabetes", "Early", 100, 1000.0)], "a bigint, b bigint, c string, d string, e int, f double")
    seg = seg.toDF(*SPECS["patient_segments"].column_names).withColumn("average_treatment_cost", F.col("average_treatment_cost").cast("decimal(15,2)"))
    assert load.load_batches(spark, store, [(SPECS["patient_segments"], seg)]).first()["status"] == "loaded"
    bad = spark.createDataFrame([(1, "Diagnosis to First Rx", 30, 1000.0)], "a bigint, b string, c int, d double")
    bad = bad.toDF(*ms.column_names).withColumn("impact_on_sales_potential", F.col("impact_on_sales_potential").cast("decimal(7,2)"))
    bad = bad.withColumn("_file", F.lit("f")).withColumn("_row", F.lit(0).cast("bigint"))
    r = load.load_batches(spark, store, [(ms, bad)]).first()
    assert r["status"] == "rejected" and r["type_violations"] == 1
    assert store.read(ms).count() == 0


def test_empty_batch_is_skipped(spark, tmp_path):
    store = load.TargetStore(spark, str(tmp_path / "t"))
    empty = spark.createDataFrame([], SPECS["products"].schema)
    r = load.load_batches(spark, store, [(SPECS["products"], empty)]).first()
    assert r["status"] == "skipped" and r["batch_rows"] == 0


def test_dependency_levels_keep_every_reference_ordered():
    specs = list(TABLES)
    levels = load.dependency_levels(specs)
    level_of = {i: k for k, level in enumerate(levels) for i in level}
    assert sorted(level_of) == list(range(len(specs)))
    for i, s in enumerate(specs):
        for fk in s.foreign_keys:
            j = [t.name for t in specs].index(fk.parent)
            assert level_of[j] < level_of[i]
    backwards = list(reversed(specs))
    level_of = {i: k for k, level in enumerate(load.dependency_levels(backwards)) for i in level}
    for i, s in enumerate(backwards):
        for fk in s.foreign_keys:
            j = [t.name for t in backwards].index(fk.parent)
            assert level_of[i] < level_of[j]


def test_concurrent_load_equals_one_by_one(spark, odd, tmp_path):
    a = load.TargetStore(spark, str(tmp_path / "a"))
    b = load.TargetStore(spark, str(tmp_path / "b"))
    batches = [(t, load.read_batch(spark, odd, t)) for t in TABLES]
    ra = [tuple(r) for r in load.load_batches(spark, a, batches, concurrent=True).collect()]
    rb = [tuple(r) for r in load.load_batches(spark, b, batches, concurrent=False).collect()]
    assert ra == rb


def test_blocks_one_after_another_equal_their_union(spark, tmp_path):
    first = [(1, 1, 1, 1, 1, 100.0, "2023-01-01"), (2, 2, 2, 2, 2, 50.0, "2023-02-01")]
    second = [(3, 1, 3, 1, 4, 70.0, "2024-01-05"), (4, None, 4, 2, 6, -5.0, "2024-03-01")]
    one_by_one = _fixture_store(spark, tmp_path / "a")
    for block in (first, second):
        assert load.load_batches(spark, one_by_one, [_sale(spark, block)]).first()["status"] == "loaded"
    at_once = _fixture_store(spark, tmp_path / "b")
    assert load.load_batches(spark, at_once, [_sale(spark, first + second)]).first()["status"] == "loaded"
    a = sorted(map(tuple, one_by_one.read(SPECS["sales_data"]).collect()))
    b = sorted(map(tuple, at_once.read(SPECS["sales_data"]).collect()))
    assert a == b and len(a) == 4
