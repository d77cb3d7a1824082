"""Session settings and the shared work folder.

Every job works in UTC: dates are UTC calendar days of epoch milliseconds and
``utc`` texts are UTC wall-clock times.  Jobs that store tables (pages, stamps,
quarantine tables, upserted histories, streaming state) write below the folder
the cluster names in ``spark.checkpoint.dir``.  That folder must be shared by
all executors; only a local-mode session without the setting gets a private
scratch folder, so tests and laptop runs work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, as every job assumes."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only where it is unset.

    On a cluster the setting must name shared storage (HDFS, S3, ...).  A
    local-mode session without it gets a fresh folder under the system temp
    directory, which is then registered both as the session setting and as
    the SparkContext checkpoint directory.
    """
    folder = spark.conf.get(CHECKPOINT_KEY, None)
    if not folder:
        jdir = spark.sparkContext._jsc.getCheckpointDir()
        folder = jdir.get() if jdir.isPresent() else None
    if not folder:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a folder shared by all executors"
            )
        folder = tempfile.mkdtemp(prefix="tidemark-")
        try:
            spark.conf.set(CHECKPOINT_KEY, folder)
        except Exception:  # some sessions refuse core options at run time
            pass
    if not spark.sparkContext._jsc.getCheckpointDir().isPresent():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, below the shared folder."""
    return f"{shared_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def is_local_path(path: str) -> bool:
    return path.startswith("/") or path.startswith("file:")


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def ensure_dir(path: str) -> None:
    """Create a local folder; remote folders are created by Spark's writers."""
    if is_local_path(path):
        os.makedirs(local_path(path), exist_ok=True)


def recommended_conf(executor_cores_total: int = 8) -> dict[str, str]:
    """Settings the jobs are designed for, to apply when building a cluster session.

    AQE re-plans joins at run time (broadcast only when the measured side is
    small), splits skewed shuffle partitions and coalesces small ones;
    partitions aim at a few hundred megabytes; streaming state lives in
    RocksDB so per-key state can exceed executor memory; checkpoint files
    that merges write before overwriting are removed by Spark once nothing
    references them.
    """
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.shuffle.partitions": str(max(8, 4 * executor_cores_total)),
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
    }
