"""Session settings and the shared work folder used for snapshots and checkpoints."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume: UTC wall clock and adaptive execution.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "eventcast",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_SETTINGS, "spark.ui.enabled": "false", **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Snapshots, manifests, quarantine and stream checkpoints go under it, so they
    survive the loss of any executor. Raises when the setting is absent.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    return str(path).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/eventcast/{job}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The folder under the shared one in which ``job`` continues its work on ``tables_dir``."""
    name = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/eventcast/{job}/{name}"
