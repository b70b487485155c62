"""Session helpers: where jobs put the folders they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and stream checkpoints below it, so every
    executor and a restarted driver see the same files.  When the setting is
    unset on a local session (as in tests) a private folder is created and
    registered; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="postpulse-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under :func:`shared_dir`."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
