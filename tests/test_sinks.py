"""Committed folders: parts become visible only when committed; nothing is rewritten."""

from __future__ import annotations

from rxfield.session import new_run_dir, shared_dir


def test_run_folders_live_under_the_checkpoint_setting(spark):
    base = shared_dir(spark)
    assert base == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)
