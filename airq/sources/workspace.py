"""Where jobs that write tables keep their output when the caller gives no explicit folder.

On a cluster the shared folder named by ``spark.checkpoint.dir`` is used, because it is reachable
from every executor and survives the loss of any one of them. Only a local-mode session without
that setting falls back to a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; in local mode one is created and set when missing."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    try:
        context = spark.sparkContext
    except Exception:  # Spark Connect sessions expose only the configuration
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    root = context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    root = tempfile.mkdtemp(prefix="airq-checkpoints-")
    context.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint folder."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, "airq-runs", f"{job}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
