"""Session settings and scratch locations shared by the jobs.

All lake times are UTC, so jobs pin ``spark.sql.session.timeZone`` to UTC before building plans.
Jobs that must materialise intermediate tables or streaming checkpoints put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``). Only a local session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "tidelake", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume (UTC clock, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; day and minute boundaries of every job are UTC ones."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let the last of repeated JSON keys count in VARIANT documents, as it does with a declared schema."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or a checkpoint folder already set on the context). A local
    session without one gets a fresh temporary folder; a cluster session without one is an error,
    because a machine-local folder is not visible to executors and does not survive their loss.
    """
    context_dir = spark.sparkContext.getCheckpointDir()
    if context_dir:
        return context_dir.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lake jobs on a cluster")
    root = tempfile.mkdtemp(prefix="tidelake-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """The folder a job writes to: ``folder`` when the caller names one, else a fresh, unique folder
    under the checkpoint root for this run."""
    if folder:
        return folder.rstrip("/")
    return f"{checkpoint_root(spark)}/tidelake/{name}-{uuid.uuid4().hex[:12]}"
