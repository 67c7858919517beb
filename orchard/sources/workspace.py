"""Where jobs keep intermediate tables, streaming checkpoints and outputs.

Jobs that must write before they can return rows (round trips, snapshots,
streaming state) use a folder under the cluster's shared checkpoint
directory, named by ``spark.checkpoint.dir``. On a cluster that setting must
point at shared storage. Only a local session without the setting gets a
fresh folder of its own, so tests and laptops work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set for local sessions only
    when it is missing."""
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate "
            "tables need a folder on shared storage"
        )
    base = tempfile.mkdtemp(prefix="orchard-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder path, unique to this call, under the shared folder."""
    return f"{shared_dir(spark)}/orchard/{name}-{uuid.uuid4().hex[:12]}"
