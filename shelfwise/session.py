"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job of the package relies on.  Timestamps are compared as UTC
# days, and adaptive execution handles skewed keys (the catalog index page,
# heavily used concepts) and small join sides at run time.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the package's required settings to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "shelfwise", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the package's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**REQUIRED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the cluster's checkpoint folder.

    Written tables here cut lineage and survive the loss of executors.  The
    folder must be set by the cluster (``spark.checkpoint.dir``); the package
    never invents a machine-local one.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_path(spark: SparkSession, kind: str) -> str:
    """A fresh, never reused folder under the work folder for one written table."""
    return f"{work_dir(spark)}/shelfwise/{kind}/{uuid.uuid4().hex}"
