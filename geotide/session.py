"""Where jobs keep their outputs, progress and checkpoints.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``.
Only a local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and stream checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. A local session that has no
    such setting gets a new temporary folder, which is also registered as the
    checkpoint folder; a cluster session without the setting is an error.
    """
    configured = _configured_dir(spark)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors before running jobs"
        )
    root = tempfile.mkdtemp(prefix="geotide-")
    spark.sparkContext.setCheckpointDir(root)
    return (spark.sparkContext.getCheckpointDir() or root).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"
