"""Where jobs keep checkpoints and the tables they write.

Jobs that write tables or streaming checkpoints put them under the shared
folder named by ``spark.checkpoint.dir``, which on a cluster must be a
distributed file system every executor can reach. Only a local session
without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # spark.checkpoint.dir cannot be changed on a running session; the
        # context's checkpoint folder can, and later calls find it there.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetpulse-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for checkpoints and job tables")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job (never reused, never removed here)."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
