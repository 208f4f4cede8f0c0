"""Session helpers: where a job may write its intermediate and output data.

Jobs that stage files, publish tables or keep streaming checkpoints write under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``).  The setting
is read from the running session and never replaced; a job refuses to run when
it is missing instead of falling back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, without a trailing slash."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/sparkprep/{purpose}-{uuid.uuid4().hex[:12]}"


def run_database(spark: SparkSession, purpose: str) -> str:
    """Create a new catalog database whose tables live in a fresh shared folder.

    Returns the database name.  Managed tables created in it are stored under
    ``run_folder(spark, purpose)``, so they never land in a machine-local
    warehouse directory.
    """
    name = f"{purpose}_{uuid.uuid4().hex[:10]}"
    location = run_folder(spark, purpose)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def ensure_reliable_checkpoints(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared checkpoint folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))
