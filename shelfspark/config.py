"""Session-level settings the jobs read from the active SparkSession."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def state_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` when the cluster names one, then the
    SparkContext checkpoint directory, and finally a folder under the SQL
    warehouse (which is shared storage on a cluster).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_shelfspark_state"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the state root."""
    root = state_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the state root for one run of ``job``."""
    return f"{state_root(spark)}/{job}/run-{uuid.uuid4().hex}"
