"""Timetable loading job."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators.staging import SUPPLEMENTED, timetable_variant
from headway.session import new_work_dir, prepare
from headway.sources.static_files import REQUIRED_COLUMNS, check_columns, read_static_csv
from headway.sources.static_files import load_static_timetable as load_tables
from headway.sources.tables import RawTables, stored_columns, table_path


def load_static_timetable(spark: SparkSession, root: str, target_dir: str | None = None,
                          loaded_at: datetime | None = None) -> DataFrame:
    """Replace the six staged timetable tables from the raw timetable tables in ``root``.

    Routes, stops and both calendars take all rows; trips and stop times take
    the supplemented timetable.  One load instant (default: now) stamps every
    table of the run.
    """
    prepare(spark)
    raw = RawTables(spark, root)
    check_columns({table: stored_columns(spark, root, f"gtfs_{table}") for table in REQUIRED_COLUMNS})
    sources = {
        "routes": raw.routes,
        "stops": raw.stops,
        "trips": timetable_variant(raw.trips, SUPPLEMENTED),
        "stop_times": timetable_variant(raw.stop_times, SUPPLEMENTED),
        "calendar": raw.calendar,
        "calendar_dates": raw.calendar_dates,
    }
    stamp = loaded_at or datetime.now(timezone.utc)
    return load_tables(spark, sources, target_dir or new_work_dir(spark, "timetable"), stamp)


def load_timetable_folder(spark: SparkSession, folder: str, target_root: str, loaded_at: datetime | None = None) -> None:
    """Replace the six raw timetable tables in ``target_root`` from the GTFS text files in ``folder``.

    All headers are checked first, so a delivery that lacks a column changes no
    table.  Fields stay text exactly as delivered, with one load instant for all.
    """
    prepare(spark)
    sources = {table: read_static_csv(spark, f"{folder}/{table}.txt", table) for table in REQUIRED_COLUMNS}
    stamp = F.lit((loaded_at or datetime.now(timezone.utc)).isoformat()).alias("loaded_at_utc")
    for table, source in sources.items():
        source.select("*", stamp).write.mode("overwrite").parquet(table_path(target_root, f"gtfs_{table}"))


def timetable_contents(spark: SparkSession, target_root: str) -> DataFrame:
    """For each column of the raw timetable tables, how many rows were written, are filled, and differ.

    ``distinct_values`` compares filled texts exactly.  Each table is read once.
    """
    reports = []
    for table, columns in REQUIRED_COLUMNS.items():
        rows = spark.read.parquet(table_path(target_root, f"gtfs_{table}"))
        counts = rows.agg(F.count("*").alias("rows"), *[
            count for c in columns for count in (F.count(F.when(F.col(c) != "", 1)).alias(f"{c}_filled"),
                                                 F.count_distinct(F.when(F.col(c) != "", F.col(c))).alias(f"{c}_distinct"))])
        per_column = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("rows").alias("rows_written"),
                                        F.col(f"{c}_filled").alias("filled_values"), F.col(f"{c}_distinct").alias("distinct_values"))
                               for c in columns])
        reports.append(counts.select(F.lit(table).alias("table_name"), F.inline(per_column)))
    return reduce(DataFrame.unionByName, reports)
