"""Session helpers shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Event times on the wire are UTC wall-clock text; parsing them and deriving
    dates must not depend on the machine's zone or on daylight-saving changes.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs cut long lineages by writing there, so a lost executor never forces a
    recomputation from the start. The folder must be set by the deployment;
    tests set their own scratch folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # One machine runs every task, so a private folder is shared by all.
        root = tempfile.mkdtemp(prefix="roadflow-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares"
        )
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register ``spark.checkpoint.dir`` with the context so ``checkpoint()`` works."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run's files."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/roadflow-{name}-{uuid.uuid4().hex[:12]}"
