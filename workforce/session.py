"""Session helpers: a configured SparkSession and a shared scratch folder.

On a cluster, scratch data (checkpoints, intermediate tables) must live on the
shared file system named by ``spark.checkpoint.dir``. That setting is read from
the session; only when it is unset (a laptop or a test) is a local folder
created and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "workforce", **conf: str) -> SparkSession:
    """A session configured for the warehouse jobs.

    AQE re-plans joins at run time (sort-merge to broadcast when a side proves
    small, skewed partitions split) and coalesces small shuffle partitions.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared scratch folder of the session.

    Uses ``spark.checkpoint.dir`` when the session names one; otherwise makes
    a local folder and sets it as the checkpoint directory. On a cluster, where
    machines don't share local folders, a missing setting is an error.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="workforce-scratch-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under the scratch folder for one run's output."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
