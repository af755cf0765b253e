"""Session helpers: where jobs keep what they write, and a session for the command line.

Jobs that write tables, checkpoints or models put them under the shared folder the
cluster names in ``spark.checkpoint.dir``. Each run takes a fresh sub-folder, so a
job never overwrites or deletes what another run left behind.
"""

from __future__ import annotations

import logging
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    try:
        master = spark.sparkContext.master
    except Exception:
        master = spark.conf.get("spark.master", "")
    return str(master).startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Only a local session without that setting
    gets a fresh folder of its own (this is how tests run); on a cluster the
    setting is required, since a machine-local folder is not visible to executors.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        try:
            value = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
        except Exception:
            value = None
    if value:
        return value.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; set it to a folder every executor can reach"
        )
    value = tempfile.mkdtemp(prefix="rxfield-")
    spark.conf.set(CHECKPOINT_KEY, value)
    try:
        spark.sparkContext.setCheckpointDir(value)
    except Exception:
        pass
    log.info("no %s set on a local session; using %s", CHECKPOINT_KEY, value)
    return value


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/rxfield/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def stable_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """A folder that is the same on every run with the same parts (for restartable streams)."""
    tail = "/".join(p.strip("/").replace("/", "_").replace(":", "_") for p in parts if p)
    return f"{shared_dir(spark)}/rxfield/{job}/{tail}" if tail else f"{shared_dir(spark)}/rxfield/{job}"


def build_session(master: str | None = None, app_name: str = "rxfield", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and partition counts from runtime sizes and
    splits skewed join partitions; the Spark UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        # Shuffle partitions of about 128 MB after coalescing; enough initial partitions
        # that a large fact shuffle never starts with oversized tasks.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Dimensions (products, territories, representatives) join by broadcast up to
        # this estimated size; beyond it Spark falls back to a shuffle join.
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        # Per-HCP streaming state grows with the HCP dimension: keep it in RocksDB, off
        # the JVM heap, with incremental checkpoints.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def path_join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])

