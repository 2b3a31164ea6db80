"""Session settings and the shared storage area used by the jobs.

All calendar columns are derived in UTC, so sessions built here pin the session time zone.
Written tables and streaming checkpoints go under the folder the cluster names as its
checkpoint directory, so that they live on shared storage and survive executor loss.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "brasserie", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder jobs write stored tables and checkpoints below.

    This is the cluster's checkpoint folder (`spark.checkpoint.dir`). Where none is set, a session
    with a local master gets a new temporary folder, which then serves as its checkpoint folder; on
    a cluster that would be lost with its machine, so there the setting is required.
    """
    context = spark.sparkContext
    path = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path is None:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="brasserie-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
        path = context.getCheckpointDir()
    return path


def table_path(spark: SparkSession, layer: str, name: str) -> str:
    """Location of a stored table of one layer (bronze, silver, gold or ops) in the shared folder."""
    return posixpath.join(shared_dir(spark), "brasserie", layer, name)


def run_path(spark: SparkSession, layer: str, name: str) -> str:
    """A new folder for one run's copy of a table, so that earlier results stay readable."""
    return posixpath.join(table_path(spark, layer, name), uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it is missing."""
    if not path_exists(spark, path):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    return sorted(status.getPath().getName() for status in found)
