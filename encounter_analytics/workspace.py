"""Where jobs keep their intermediate tables, stream sinks and checkpoints.

Everything goes under the session's checkpoint directory (``spark.checkpoint.dir``
or ``SparkContext.setCheckpointDir``), which on a cluster names a folder every
executor can reach. Each run takes a fresh, uniquely named sub-folder, so no job
ever needs to delete anything to start clean.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A single-machine session (``local`` master) without one gets a fresh
    temporary folder; a cluster session without one is an error, since a
    machine-local folder would not be visible to the executors.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is not None:
        root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
        master = sc.master
    else:
        root = spark.conf.get("spark.checkpoint.dir", None)
        master = spark.conf.get("spark.master", "")
    if not root:
        if not master.startswith("local"):
            raise RuntimeError(
                "no checkpoint directory: set spark.checkpoint.dir (or call "
                "SparkContext.setCheckpointDir) to a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="encounter-analytics-")
        if sc is not None:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one run of a job (not created until written)."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
