"""Helpers that write small hand-made raw tables for tests; every row they produce is made up."""

from __future__ import annotations

from datetime import datetime, timezone

from headway.sources.tables import SCHEMAS, table_path

LOADED = "2026-08-31T12:00:00.000000+00:00"


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def write_tables(spark, root: str, tables: dict[str, list[tuple]]) -> str:
    """Write each ``name -> rows`` as ``<root>/<name>.parquet`` with the raw schema."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(table_path(root, name))
    return root


def epoch(text: str) -> int:
    return int(utc(text).timestamp())


def update(ingested: str, trip: str, route: str, start_date: str, stop: str, predicted: str | None,
           start_time: str = "09:30:00") -> tuple:
    """One stored stop update; the feed header time is taken 7 seconds before capture."""
    arrival = epoch(predicted) if predicted else None
    return (utc(ingested), epoch(ingested) - 7, "1", trip, route, start_date, start_time, None, stop, None,
            arrival, arrival)
