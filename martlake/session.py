"""Session settings shared by every job.

Business time in the warehouse is UTC: report windows, days and text times are
all read and written in UTC, so jobs pin the session time zone.  Adaptive query
execution stays on so that Spark re-plans joins and partition counts from the
sizes it actually sees (small dimension sides become broadcasts, skewed
partitions are split).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"

# Settings every job relies on; applied to an existing session by use_warehouse_settings().
JOB_SETTINGS = {
    "spark.sql.session.timeZone": UTC,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app_name: str = "martlake", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session configured for the warehouse jobs.

    ``master`` is only set when given, so that ``spark-submit`` decides it on a cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_warehouse_settings(spark: SparkSession) -> SparkSession:
    """Apply the job settings (UTC business time, adaptive execution) to a session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only when the session names
    none and runs in local mode is a private folder created, so that local runs
    and tests work; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for checkpoints")
    local = tempfile.mkdtemp(prefix="martlake-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """The path of a fresh sub-folder of the checkpoint root; Spark's writers create it."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
