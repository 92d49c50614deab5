"""Session helpers: shared work folders and sensible defaults.

Jobs that write intermediate or output tables without an explicit path place
them under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder is shared by all executors, so a lost executor's work can be redone
from it.  A folder is only invented when the setting is missing *and* Spark
runs in local mode; on a cluster a missing setting is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one up in local mode only."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="quarry-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/quarry-work/{name}-{uuid.uuid4().hex[:12]}"


def builder(app_name: str = "quarry", master: str | None = None, shuffle_partitions: int | None = None):
    """A SparkSession builder with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time, and splits skewed join partitions (one movie holds a tenth of all
    ratings).  The UI is off because batch jobs do not need a web server.
    """
    b = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b
