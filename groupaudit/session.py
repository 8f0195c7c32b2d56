"""Session helpers: a local session for tests and scripts, and the shared work folder.

Jobs that write tables put them under the folder the cluster names in
``spark.checkpoint.dir``; on a cluster that is a shared file system, so a lost
executor never takes a written table with it.  Only when the setting is unset
(a laptop, a test) is a fresh local folder chosen and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app_name: str = "groupaudit") -> SparkSession:
    """A local session configured the way the jobs expect: UTC, AQE on, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder; set a
    fresh local one only when neither is configured.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        # Spark Connect sessions have no local context; the setting is all there is.
        context = None
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        if context is None or not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="groupaudit-")
        context.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    elif context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_path(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, under the shared work folder."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
