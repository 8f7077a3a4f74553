"""Session-level settings shared by the jobs: where durable job state lives."""

from __future__ import annotations

import os
import tempfile
import uuid
import warnings

from pyspark.sql import SparkSession


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and written tables.

    It is the cluster's ``spark.checkpoint.dir``. Callers that run without a
    cluster setting (tests, local runs) must set it on the session first.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tabscope-state-")
        warnings.warn(f"spark.checkpoint.dir is unset; using {root} for job state")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the state root for one run of a job."""
    return f"{state_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def materialize(df):
    """Compute `df` now and cut its lineage by a reliable checkpoint in the shared folder."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{state_root(df.sparkSession)}/checkpoints")
    return df.checkpoint(eager=True)
