"""Where jobs keep checkpoints and outputs.

Streaming checkpoints and intermediate tables must live on storage every
executor and the driver share.  The folder comes from the session's
``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``).  Only a local
session without that setting gets a fresh temporary folder, so tests and
single-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the driver and executors"
        )
    folder = tempfile.mkdtemp(prefix="ingestline-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job under the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"
