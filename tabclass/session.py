"""Session helpers: where jobs keep their outputs and how a default session is built."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no such setting, a fresh folder is made and registered
    as the checkpoint directory, so tests and single-machine runs work too.  On a
    cluster the setting is required: a machine-local folder would not survive the
    loss of an executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tabclass jobs")
    folder = tempfile.mkdtemp(prefix="tabclass-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/tabclass/{job}/{uuid.uuid4().hex}"


def build_session(app: str = "tabclass", master: str | None = None) -> SparkSession:
    """A session with the settings these jobs expect: UTC, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master or not os.environ.get("SPARK_MASTER"):
        builder = builder.master(master or "local[*]")
    return builder.getOrCreate()
