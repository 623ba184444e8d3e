"""Where jobs put the tables they write between steps.

Intermediate and published tables go to a folder every executor can reach:
the one the cluster names in ``spark.checkpoint.dir``. Only a local session
without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _context(spark: SparkSession):
    """The session's SparkContext, or None where there is none (a Spark Connect session)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset, a local-mode session gets a new temporary folder, which is
    also made the checkpoint folder. On a cluster an unset value is an error,
    since a machine-local folder is not visible to other executors.
    """
    sc = _context(spark)
    root = spark.conf.get(CHECKPOINT_CONF, None) or (sc.getConf().get(CHECKPOINT_CONF) if sc else None)
    if root:
        if sc is not None and sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current.rstrip("/")
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors before running this job"
        )
    root = tempfile.mkdtemp(prefix="starmend-")
    spark.conf.set(CHECKPOINT_CONF, root)
    sc.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder path, unique to this call, under the shared root."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
