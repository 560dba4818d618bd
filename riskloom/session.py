"""Session helpers: a tuned local session for tools and tests, and the
shared folder where jobs write tables and checkpoints."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package assumes: UTC so that derived
# timestamps and dates mean the same on every executor, and AQE so that
# shuffle partition counts and skewed joins are re-planned at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoint files of ordered scans are removed once no DataFrame uses
    # them, so the shared folder does not grow with every job.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "riskloom", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Jobs never fall back to a machine-local temporary folder;
    callers that run without a configured folder (tests) must set one.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints and written tables")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A folder for one job's outputs under the shared folder.

    With ``run_id`` the folder is stable, so reruns find what an earlier run
    wrote (used by idempotent ingest and upsert jobs); without it each call
    gets a fresh folder.
    """
    leaf = run_id if run_id is not None else uuid.uuid4().hex
    return os.path.join(shared_dir(spark), "riskloom", name, leaf)
