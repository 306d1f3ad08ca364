"""Session settings the jobs rely on, and where they keep intermediate files.

The caller owns the SparkSession. ``recommended_conf`` lists the settings the
jobs are tuned for; ``work_dir`` gives a fresh folder under the session's
checkpoint directory, which on a cluster is a shared folder every executor can
reach. Only when no checkpoint directory is set (local runs and tests) does it
create one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import SparkSession

# Settings for large runs: adaptive execution re-plans joins, coalesces small
# shuffle partitions and splits skewed ones at run time; timestamps are UTC.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def _context(spark: SparkSession):
    """The SparkContext of a classic session; Spark Connect sessions have none."""
    try:
        return spark.sparkContext
    except PySparkNotImplementedError:
        return None


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a new local folder only when unset."""
    sc = _context(spark)
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc is not None:
            sc.setCheckpointDir(configured)
        return configured
    master = spark.conf.get("spark.master", "local")
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="loanworks-checkpoints-")
    if sc is not None:
        sc.setCheckpointDir(local)
    else:
        spark.conf.set("spark.checkpoint.dir", local)
    return local


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run's outputs, under the checkpoint directory."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
