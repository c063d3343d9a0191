"""Session settings and the shared work folder.

Reports, snapshots and stream checkpoints are written under the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that setting must point at shared storage; only a
``local[...]`` session without it gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings the reports rely on: runtime re-planning, skew splitting and zone-free times.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Shuffle partitions are coalesced to about this size after each stage.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Scan splits of this size keep the task count of a full-history scan manageable.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "mallpulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings; ``conf`` wins on conflicts."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``. A local session without it gets a new temporary
    folder, which is then recorded as the session's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    folder = tempfile.mkdtemp(prefix="mallpulse-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder for one kind of output: ``spark.mallpulse.output.dir`` if set, else under the work folder."""
    base = spark.conf.get("spark.mallpulse.output.dir", None) or os.path.join(work_dir(spark), "mallpulse")
    return f"{base.rstrip('/')}/{name}"
