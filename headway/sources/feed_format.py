"""Landed feed files as a Spark data source: ``spark.read.format("transit_feed").load(folder)``.

Gives the rows of ``feeds.flatten_stop_updates``, one for each stop-time update of every
decodable file below the folder.  ``readStream`` takes in new files as they land, ordered
by modification time and path; that pair is the stream's offset, so a restart goes on
where it stopped.  Files are listed and read through Arrow's file systems.

Options: ``filesPerTask`` (default 64), and for streams ``settleSeconds`` (default 5), the
age a file must have before it is taken in.  It covers files that land side by side with
one modification time.
"""

from __future__ import annotations

import re
import sys
import time
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from headway.sources import feeds
from headway.sources.tables import RT_STOP_UPDATES

FORMAT = "transit_feed"
_CAPTURE = re.compile(r"feed_([0-9]{8}T[0-9]{12})Z")


class FeedFiles(InputPartition):
    """Files that one task reads."""

    def __init__(self, paths: list[str]):
        self.paths = paths


def _listed(folder: str) -> list[tuple[int, str]]:
    """Modification time and path of every feed file below ``folder``, in that order."""
    system, place = fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))
    found = system.get_file_info(fs.FileSelector(place, recursive=True, allow_not_found=True))
    return sorted((info.mtime_ns or 0, info.path) for info in found if info.is_file and info.path.endswith(".pb"))


class _Reading:
    """What batch and stream readers share."""

    def __init__(self, options: dict[str, str]):
        self.folder = options["path"]
        self.per_task = int(options.get("filesPerTask", 64))
        self.settle = float(options.get("settleSeconds", 5))

    def _dealt(self, paths: list[str]) -> list[FeedFiles]:
        # Spark wants one partition at least.
        return [FeedFiles(paths[i:i + self.per_task]) for i in range(0, max(1, len(paths)), self.per_task)]

    def read(self, partition: FeedFiles) -> Iterator[pa.RecordBatch]:
        message = feeds.feed_message_class()
        system, _ = fs.FileSystem.from_uri(re.sub("^file:/+", "/", self.folder))
        for path in partition.paths:
            with system.open_input_stream(path, compression=None) as source:
                content = source.read()
            out = {name: [] for name in feeds.DECODED_SCHEMA.names}
            feeds.decode_payload(message, path, content, out)
            rows = [i for i, kind in enumerate(out["row_kind"]) if kind == feeds.UPDATE_ROW]
            stamp = _CAPTURE.search(path)
            captured = datetime.strptime(stamp[1], "%Y%m%dT%H%M%S%f").replace(tzinfo=timezone.utc) if stamp else None
            columns = {name: [values[i] for i in rows] for name, values in out.items()} | {"ingested_at_utc": [captured] * len(rows)}
            kinds = {"string": pa.string(), "bigint": pa.int64(), "timestamp": pa.timestamp("us", tz="UTC")}
            schema = pa.schema([(f.name, kinds[f.dataType.simpleString()]) for f in RT_STOP_UPDATES.fields])
            if rows:
                yield pa.RecordBatch.from_pydict({name: columns[name] for name in schema.names}, schema)


class FeedReader(_Reading, DataSourceReader):
    def partitions(self) -> list[FeedFiles]:
        return self._dealt([path for _, path in _listed(self.folder)])


class FeedStreamReader(_Reading, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"modified": -1, "path": ""}

    def latestOffset(self) -> dict:
        settled = [file for file in _listed(self.folder) if file[0] <= (time.time() - self.settle) * 1e9]
        return dict(zip(("modified", "path"), settled[-1])) if settled else self.initialOffset()

    def partitions(self, start: dict, end: dict) -> list[FeedFiles]:
        after, last = (start["modified"], start["path"]), (end["modified"], end["path"])
        return self._dealt([file[1] for file in _listed(self.folder) if after < file <= last])

    def commit(self, end: dict) -> None:
        """Files stay where they landed, so there is nothing to let go."""


class FeedSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        return RT_STOP_UPDATES

    def reader(self, schema: StructType) -> FeedReader:
        return FeedReader(self.options)

    def streamReader(self, schema: StructType) -> FeedStreamReader:
        return FeedStreamReader(self.options)


def register_feed_format(spark: SparkSession) -> None:
    """Make the format known to the session; executors get its code with each query."""
    from pyspark import cloudpickle

    for module in (feeds, sys.modules[__name__]):
        cloudpickle.register_pickle_by_value(module)
    spark.dataSource.register(FeedSource)
