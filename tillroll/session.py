"""Session settings every job relies on, and the shared folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_local_folders: dict[str, str] = {}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: all instants are UTC, business days are
    derived explicitly with ``local_day``."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without the
    setting (tests, a laptop) gets a fresh folder of its own, the same one for
    as long as its application runs.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context = spark.sparkContext
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    if context.applicationId not in _local_folders:
        _local_folders[context.applicationId] = tempfile.mkdtemp(prefix="tillroll-")
        context.setCheckpointDir(_local_folders[context.applicationId])
    return _local_folders[context.applicationId]


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tillroll/{purpose}-{uuid.uuid4().hex[:12]}"
