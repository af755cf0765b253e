"""Integrity checks, typed scans, milestone keys and expansion."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from rxfield.operators import milestones
from rxfield.plans import quality as jobs
from rxfield.sources import tables as src
from tests.conftest import duck_for


def test_checks_find_injected_faults(spark, odd):
    report = {r["table_name"]: r for r in jobs.validation_report(spark, odd).collect()}
    assert report["sales_data"]["pk_violations"] > 0
    assert report["products"]["type_violations"] > 0
    assert report["journey_milestones"]["pk_violations"] == 0


def test_scan_or_empty_missing_table(spark, tmp_path, caplog):
    scan_log = src.ScanLog()
    df = src.scan_or_empty(spark, str(tmp_path), "hcp_interactions", scan_log=scan_log)
    assert df.count() == 0
    assert [f.name for f in df.schema.fields] == [
        "interaction_id", "hcp_id", "sales_rep_id", "interaction_date", "interaction_type", "duration_minutes"
    ]
    assert scan_log.missing == ["hcp_interactions"]
    with pytest.raises(Exception):
        src.scan_or_empty(spark, str(tmp_path), "hcp_interactions", fallback=False).schema


def test_surrogate_keys_follow_file_order(spark, odd):
    got = jobs.surrogate_keys(spark, odd, start=10).orderBy("milestone_id").collect()
    want = duck_for(odd).execute(
        f"SELECT * FROM read_parquet('{odd}/journey_milestones.parquet', file_row_number=true) ORDER BY file_row_number"
    ).fetchall()
    assert [r["milestone_id"] for r in got] == list(range(11, 11 + len(want)))
    assert [tuple(r)[1:] for r in got] == [w[:4] for w in want]


def test_surrogate_keys_across_many_files(spark, odd, tmp_path):
    # Several files, read in many partitions: numbering follows file names, then rows.
    raw = src.read_table(spark, odd, "journey_milestones").withColumn("_i", F.monotonically_increasing_id())
    folder = tmp_path / "journey_milestones.parquet"
    raw.repartitionByRange(5, "_i").sortWithinPartitions("_i").drop("_i").write.parquet(str(folder))
    got = jobs.surrogate_keys(spark, str(tmp_path)).orderBy("milestone_id").collect()
    want = duckdb.execute(
        f"SELECT * FROM read_parquet('{folder}/*.parquet', filename=true, file_row_number=true) "
        "ORDER BY filename, file_row_number"
    ).fetchall()
    assert [r["milestone_id"] for r in got] == list(range(1, len(want) + 1))
    assert [tuple(r)[1:] for r in got] == [w[:4] for w in want]


def test_expand_fixture(spark):
    seg = spark.createDataFrame(
        [(1, "Diabetes"), (2, "Oncology"), (3, "Migraine"), (4, None), (5, "diabetes"), (6, "Diabetes ")],
        "patient_segment_id bigint, disease_area string",
    )
    got = milestones.expand_milestones(seg).groupBy("patient_segment_id").count().orderBy("patient_segment_id")
    assert [r["count"] for r in got.collect()] == [3, 3, 2, 2, 2, 2]
