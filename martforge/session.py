"""Where jobs keep intermediate and stored data.

Stored tables, landed extracts and streaming progress go to a shared folder
every executor can reach. The cluster names it in ``spark.checkpoint.dir``;
this module only reads that setting.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``); an error when it is not configured."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/martforge/{label}-{uuid.uuid4().hex[:12]}"


def lasting_folder(spark: SparkSession, label: str, source: str) -> str:
    """The folder under the shared folder where jobs over the tables in ``source`` keep what later runs find again."""
    return f"{shared_folder(spark)}/martforge/{label}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make reliable checkpoints go to the shared folder named by ``spark.checkpoint.dir``; returns it."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = shared_folder(spark)
    spark.sparkContext.setCheckpointDir(folder)
    return folder
