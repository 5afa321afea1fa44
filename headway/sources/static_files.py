"""Loading the static GTFS timetable.

Each of the six timetable files replaces one staged table.  Columns are
taken by header name, so reordered or extra columns are harmless, and a file
that lacks a required column fails before any table is touched.  Every table
written by one run carries the same load instant.

GTFS text files are CSV with a header row, UTF-8 (possibly with a byte-order
mark), doubled quotes inside quoted fields and quoted line breaks.  Spark
reads an empty field as NULL; the loader keeps empty fields as ``''``, as
the files spell them.
"""

from __future__ import annotations

from datetime import datetime
from typing import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import staging

# Columns each timetable file must provide, by file.
REQUIRED_COLUMNS = {
    "routes": ("route_id", "agency_id", "route_short_name", "route_long_name", "route_desc", "route_type",
               "route_url", "route_color", "route_text_color", "route_sort_order"),
    "trips": ("route_id", "trip_id", "service_id", "trip_headsign", "direction_id", "shape_id"),
    "stops": ("stop_id", "stop_name", "stop_lat", "stop_lon", "location_type", "parent_station"),
    "stop_times": ("trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence"),
    "calendar": ("service_id", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday",
                 "start_date", "end_date"),
    "calendar_dates": ("service_id", "date", "exception_type"),
}

STAGERS = {
    "routes": staging.stg_routes,
    "stops": staging.stg_stops,
    "trips": lambda df: staging.stg_trips(df, None),
    "stop_times": lambda df: staging.stg_stop_times(df, None),
    "calendar": staging.stg_calendar,
    "calendar_dates": staging.stg_calendar_dates,
}

BYTE_ORDER_MARK = "﻿"


class MissingColumnsError(ValueError):
    """Raised when a timetable source lacks required columns; no table has been written."""


def read_static_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one GTFS text file by header name; empty fields become ``''``; extra columns are ignored."""
    raw = spark.read.csv(path, header=True, escape='"', multiLine=True, encoding="UTF-8")
    renamed = raw.toDF(*[c.lstrip(BYTE_ORDER_MARK).strip() for c in raw.columns])
    missing = [c for c in REQUIRED_COLUMNS[table] if c not in renamed.columns]
    if missing:
        raise MissingColumnsError(f"{path} lacks {missing}")
    return renamed.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in REQUIRED_COLUMNS[table]])


def check_columns(found: Mapping[str, Collection[str]]) -> None:
    """Raise ``MissingColumnsError`` if the columns found for any table lack a required one."""
    problems = {table: [c for c in REQUIRED_COLUMNS[table] if c not in columns] for table, columns in found.items()}
    problems = {table: cols for table, cols in problems.items() if cols}
    if problems:
        raise MissingColumnsError(f"timetable sources lack required columns: {problems}")


def load_static_timetable(spark: SparkSession, sources: Mapping[str, DataFrame], target_dir: str,
                          loaded_at: datetime) -> DataFrame:
    """Replace each staged timetable table under ``target_dir`` from its source, stamped ``loaded_at``.

    Returns ``(table_name, rows_written)`` per table.
    """
    check_columns({table: source.columns for table, source in sources.items()})
    stamp = F.lit(loaded_at.isoformat()).alias("loaded_at_utc")
    written = []
    for table, source in sources.items():
        stamped = source.select(*REQUIRED_COLUMNS[table], stamp)
        path = f"{target_dir}/{table}"
        STAGERS[table](stamped).write.mode("overwrite").parquet(path)
        written.append((table, spark.read.parquet(path).count()))
    return spark.createDataFrame(written, "table_name string, rows_written bigint")


def read_staged(spark: SparkSession, target_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{target_dir}/{table}")
