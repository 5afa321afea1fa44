"""Raw tables as the loaders store them, with fixed schemas.

The timetable tables hold every field as text, exactly as in the GTFS files,
plus the load stamp; the realtime history holds one row per stop-time update
per captured snapshot.  Schemas are declared rather than inferred, so a plan
needs no look at the files.  A column that a file lacks reads as NULL; loaders
check a file's own columns with ``stored_columns`` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


GTFS_ROUTES = _strings(
    "route_id", "agency_id", "route_short_name", "route_long_name", "route_desc", "route_type",
    "route_url", "route_color", "route_text_color", "route_sort_order", "loaded_at_utc",
)
GTFS_STOPS = _strings(
    "stop_id", "stop_name", "stop_lat", "stop_lon", "location_type", "parent_station", "loaded_at_utc",
)
GTFS_TRIPS = _strings(
    "trip_id", "route_id", "service_id", "trip_headsign", "direction_id", "shape_id",
    "feed_variant", "loaded_at_utc",
)
GTFS_STOP_TIMES = _strings(
    "trip_id", "stop_id", "arrival_time", "departure_time", "stop_sequence", "feed_variant",
    "loaded_at_utc",
)
GTFS_CALENDAR = _strings(
    "service_id", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday",
    "start_date", "end_date", "loaded_at_utc",
)
GTFS_CALENDAR_DATES = _strings("service_id", "date", "exception_type", "loaded_at_utc")

RT_STOP_UPDATES = T.StructType([
    T.StructField("ingested_at_utc", T.TimestampType(), True),
    T.StructField("feed_generated_at_epoch", T.LongType(), True),
    T.StructField("entity_id", T.StringType(), True),
    T.StructField("trip_id", T.StringType(), True),
    T.StructField("route_id", T.StringType(), True),
    T.StructField("start_date", T.StringType(), True),
    T.StructField("start_time", T.StringType(), True),
    T.StructField("trip_update_timestamp_epoch", T.LongType(), True),
    T.StructField("stop_id", T.StringType(), True),
    T.StructField("stop_sequence", T.LongType(), True),
    T.StructField("arrival_time_epoch", T.LongType(), True),
    T.StructField("departure_time_epoch", T.LongType(), True),
])

FEED_PAYLOADS = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("modification_time", T.TimestampType(), True),
    T.StructField("length", T.LongType(), True),
    T.StructField("content", T.BinaryType(), True),
])

ROUTE_SCOPE = _strings("route_id")

SCHEMAS = {
    "gtfs_routes": GTFS_ROUTES,
    "gtfs_stops": GTFS_STOPS,
    "gtfs_trips": GTFS_TRIPS,
    "gtfs_stop_times": GTFS_STOP_TIMES,
    "gtfs_calendar": GTFS_CALENDAR,
    "gtfs_calendar_dates": GTFS_CALENDAR_DATES,
    "gtfs_rt_stop_updates": RT_STOP_UPDATES,
    "rt_feed_payloads": FEED_PAYLOADS,
    "route_scope": ROUTE_SCOPE,
}


def table_path(root: str, name: str) -> str:
    """Location of a table stored as ``<root>/<name>.parquet`` (file or folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stored_columns(spark: SparkSession, root: str, name: str) -> list[str]:
    """The columns that a raw table's files really have."""
    return spark.read.parquet(table_path(root, name)).columns


class RawTables:
    """Lazy handles on the raw tables of one folder.

    Nothing is read until a DataFrame is used, and each property returns a
    fresh scan, so Catalyst prunes columns and pushes filters per use.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def routes(self) -> DataFrame:
        return self.table("gtfs_routes")

    @property
    def stops(self) -> DataFrame:
        return self.table("gtfs_stops")

    @property
    def trips(self) -> DataFrame:
        return self.table("gtfs_trips")

    @property
    def stop_times(self) -> DataFrame:
        return self.table("gtfs_stop_times")

    @property
    def calendar(self) -> DataFrame:
        return self.table("gtfs_calendar")

    @property
    def calendar_dates(self) -> DataFrame:
        return self.table("gtfs_calendar_dates")

    @property
    def stop_updates(self) -> DataFrame:
        return self.table("gtfs_rt_stop_updates")

    @property
    def feed_payloads(self) -> DataFrame:
        return self.table("rt_feed_payloads")

    @property
    def route_scope(self) -> DataFrame:
        return self.table("route_scope")


def read_route_scope(spark: SparkSession, path: str) -> DataFrame:
    """The dashboard's route scope from its seed file (a CSV with a ``route_id`` header)."""
    return spark.read.schema(ROUTE_SCOPE).csv(path, header=True, enforceSchema=False)


TIMETABLE_VARIANT_TABLES = ("gtfs_trips", "gtfs_stop_times")


def read_schedule_source(spark: SparkSession, root: str, table: str, variant: str | None = "supplemented") -> DataFrame:
    """One timetable table as the models read it: trips and stop times of one timetable variant.

    Routes, stops and both calendars are shared by the variants and come
    back whole; for trips and stop times ``variant`` selects the regular or
    the supplemented timetable (None keeps both).
    """
    from pyspark.sql import functions as F

    df = read_table(spark, root, table)
    if table in TIMETABLE_VARIANT_TABLES and variant is not None:
        df = df.where(F.col("feed_variant") == F.lit(variant))
    return df
