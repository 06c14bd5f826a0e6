"""Where jobs write their tables when the caller names no destination.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor sees the same files and lineage can
be cut with a written table.  Only when the session has no such setting (a
local run or a test) is a fresh folder created and set.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Where none is set, a local session gets a fresh one; a cluster is refused,
    since each machine would see only its own files."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="surveyspark-")
        spark.conf.set("spark.checkpoint.dir", root)
        try:
            spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
    return root


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the shared root."""
    return os.path.join(shared_root(spark), "surveyspark", f"{name}-{uuid.uuid4().hex[:12]}")
