"""Session settings the jobs rely on.

All instants are stored and compared in UTC and every local-time rule names
its zone explicitly, so the session zone must be UTC: it decides how dates
become instants and how instants print.  Adaptive execution lets Spark pick
join algorithms from runtime sizes (broadcasting only sides measured below
the threshold), coalesce small shuffle partitions and split skewed ones.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs; safe to call repeatedly."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(app_name: str = "headway", cores: str = "*", shuffle_partitions: int = 8,
                  max_partition_bytes: str = "8m") -> SparkSession:
    """A single-machine session for development and tests.

    Input splits are kept small so that test-sized tables still spread over
    all local cores; on a cluster the defaults (128 MB splits) apply.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        .config("spark.sql.files.openCostInBytes", "1m")
        .config("spark.driver.memory", os.environ.get("HEADWAY_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RUNTIME_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stored tables written by the jobs, and checkpoints that cut lineage, live
    under it so that every executor sees them.  The setting is read from the
    session; when it is unset and Spark runs in local mode (development,
    tests), a fresh folder is created and registered as the checkpoint
    directory.  On a cluster an unset setting is an error, because a
    machine-local folder would not survive the loss of a node.
    """
    context = spark.sparkContext
    configured = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not configured:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="headway-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """A new folder below ``parent`` for tables that nobody reads afterwards; it goes when the block ends."""
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        discard(spark, folder)


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller has made itself in this run."""
    fs, path = _file_system(spark, folder)
    fs.delete(path, True)


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that the URI ``path`` names, and the path on it."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in the folder ``path``, without hidden files; none for a missing folder."""
    fs, jvm_path = _file_system(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(jvm_path)] if fs.exists(jvm_path) else []
    return [name for name in names if not name.startswith((".", "_"))]


def path_has_data(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and holds any file, on whatever file system its URI names."""
    return bool(folder_names(spark, path))
