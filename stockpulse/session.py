"""Session settings and shared storage for jobs that write files.

Jobs that land data or keep streaming checkpoints write below the shared
folder the cluster names in ``spark.checkpoint.dir``.  Only when that setting
is absent and Spark runs in local mode (tests, a laptop) does the package pick
a fresh temporary folder and record it in the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def local_session(app_name: str = "stockpulse", cores: str = "*", shuffle_partitions: int = 8,
                  driver_memory: str = "8g") -> SparkSession:
    """A local session with the settings the jobs are tuned for.  In local
    mode the driver JVM runs every task, so its heap is the memory setting
    that matters."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a Spark Connect client."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and landed tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    When neither is set and the master is local, a new temporary folder is
    created and recorded in the session; on a cluster the setting is required.
    """
    sc = _context(spark)
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root and sc is not None:
        root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    if not (master or "").startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors before running jobs that write"
        )
    root = tempfile.mkdtemp(prefix="stockpulse-")
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if sc is not None:
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new path below the shared root for one run; Spark's writers create the folder."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
