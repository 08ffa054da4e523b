"""Session helpers: a configured SparkSession and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "hydrocast",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """SparkSession with the settings these jobs assume.

    AQE re-plans joins and coalesces shuffle partitions at run time, and the
    session time zone is UTC so that zone-less timestamps never shift.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and stored tables of this application.

    Uses the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh temporary folder (and the setting is filled in).
    """
    conf = spark.sparkContext.getConf()
    root = conf.get(CHECKPOINT_DIR_KEY, None) or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="hydrocast-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared root (not created yet)."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
