"""The shared folder where jobs write snapshots, checkpoints and stream state.

On a cluster this must be storage every executor and the driver can reach, so it is taken
from the session's checkpoint directory (``spark.checkpoint.dir``). Only a local session
without one gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, setting a private one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster before running jobs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reglink-checkpoint-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint directory."""
    return f"{checkpoint_root(spark).rstrip('/')}/reglink/{job}-{uuid.uuid4().hex[:12]}"
