"""Session helpers: where a job may write, and a session for command-line use.

Jobs never create, stop or reconfigure the caller's session. Output that a
job writes for its own later stages goes under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), which every executor can read,
so a lost executor's work can be recomputed or re-read from there.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when the cluster names none."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
    return root.rstrip("/")


def workspace(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder for one job's output under the shared checkpoint folder.

    The same ``name`` gives the same folder within one application, so a
    rerun replaces its earlier output. ``fresh`` adds a unique suffix.
    """
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    return f"{checkpoint_root(spark)}/panenlake/{leaf}"


def lasting_workspace(spark: SparkSession, name: str, source: str) -> str:
    """A folder for one job's progress over one source, found again by later applications.

    Spark gives each application a subfolder of its own below
    ``spark.checkpoint.dir``; progress that outlives an application goes beside them.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)).rstrip("/")
    return f"{root}/panenlake/{name}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}"


def build_session(app_name: str = "panenlake", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for: AQE, UTC, Arrow."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
