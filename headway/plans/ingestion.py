"""Realtime ingestion jobs over a folder holding landed payloads and the stored history.

``rt_feed_payloads`` lists landed files as a binary-file listing gives them
(path, modification_time, length, content); ``gtfs_rt_stop_updates`` is the
history stored so far.  Jobs that write put their output under the shared
folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.session import new_work_dir, prepare
from headway.sources import feeds, snapshots
from headway.sources.tables import RawTables


def flatten_feed_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every decodable landed file flattened to one row per stop-time update (no snapshot guard).

    Undecodable files are quarantined under the run's work folder.
    """
    prepare(spark)
    raw = RawTables(spark, root)
    work = new_work_dir(spark, "flatten")
    decoded_path = f"{work}/decoded"
    feeds.decode_feeds(raw.feed_payloads).write.parquet(decoded_path)
    decoded = spark.read.parquet(decoded_path)
    statuses = snapshots.snapshot_status(
        feeds.file_summaries(decoded), spark.createDataFrame([], "feed_generated_at_epoch bigint")
    )
    snapshots.quarantine_files(raw.feed_payloads, statuses, f"{work}/quarantine")
    return feeds.flatten_stop_updates(decoded)


def landed_snapshot_status(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file, whether ingestion would load it or skip it, given the stored history."""
    prepare(spark)
    raw = RawTables(spark, root)
    decoded_path = f"{new_work_dir(spark, 'landed')}/decoded"
    feeds.decode_feeds(raw.feed_payloads).write.parquet(decoded_path)
    files = feeds.file_summaries(spark.read.parquet(decoded_path))
    return snapshots.snapshot_status(files, snapshots.stored_epochs(raw.stop_updates, files))


def ingest_feed_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Batch ingestion of the landed files into a new history folder; returns the appended rows."""
    prepare(spark)
    raw = RawTables(spark, root)
    work = new_work_dir(spark, "ingest")
    outcome = snapshots.ingest_snapshots(
        spark, raw.feed_payloads, raw.stop_updates, f"{work}/history", f"{work}/quarantine", f"{work}/run"
    )
    return outcome.appended
