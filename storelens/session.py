"""Where jobs put what they write when the caller gives no path.

Outputs, streaming checkpoints and lineage cuts go under the shared folder
that the cluster names in ``spark.checkpoint.dir``; a machine-local scratch
folder would vanish with the executor that wrote it. Each call gets a fresh
sub-folder, so nothing written by an earlier run is ever removed or reused.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except (AttributeError, PySparkException):
            root = None
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; configure a shared folder for job outputs"
        )
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared root."""
    return posixpath.join(shared_root(spark), "storelens", f"{job}-{uuid.uuid4().hex}")
