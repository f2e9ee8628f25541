"""Where jobs keep the tables they write, their checkpoints and their progress.

Jobs write under a work folder that must be shared by every executor on a
cluster.  It is taken from the session setting `vizframe.work.dir`, else from
`spark.checkpoint.dir`; a session with neither is refused unless it runs in
local mode, where a fresh folder under the system temporary directory is used.
Each job run gets its own new sub-folder, so a run never removes data that it
did not write itself.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_KEY = "vizframe.work.dir"


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get(WORK_DIR_KEY, None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {WORK_DIR_KEY} or spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="vizframe-")
    spark.conf.set(WORK_DIR_KEY, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting it under the work folder only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = os.path.join(work_root(spark), "checkpoints")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unused folder for one run of a job."""
    return os.path.join(work_root(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")
