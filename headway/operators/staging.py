"""Staging: typed views over the raw tables, and the three dimensions.

Staging keeps one row per raw row (repeats included, so that the checks can
see them), renames nothing and only applies types.  The timetable in use is
the *supplemented* feed for trips and stop times; routes, stops and both
calendars come from all rows.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.parsing import coordinate, epoch_instant, gtfs_date, iso_instant, whole_number

SUPPLEMENTED = "supplemented"
REGULAR = "regular"


def stg_routes(raw_routes: DataFrame) -> DataFrame:
    """Typed routes: ``route_type`` and ``route_sort_order`` as integers; ``route_url`` dropped."""
    return raw_routes.select(
        "route_id", "agency_id", "route_short_name", "route_long_name", "route_desc",
        whole_number("route_type").alias("route_type"),
        "route_color", "route_text_color",
        whole_number("route_sort_order").alias("route_sort_order"),
        iso_instant("loaded_at_utc").alias("loaded_at_utc"),
    )


def stg_stops(raw_stops: DataFrame) -> DataFrame:
    """Typed stops and stations with ``decimal(9,6)`` coordinates."""
    return raw_stops.select(
        "stop_id", "stop_name",
        coordinate("stop_lat").alias("stop_lat"),
        coordinate("stop_lon").alias("stop_lon"),
        whole_number("location_type").alias("location_type"),
        "parent_station",
        iso_instant("loaded_at_utc").alias("loaded_at_utc"),
    )


def timetable_variant(raw: DataFrame, variant: str | None) -> DataFrame:
    """Rows of one timetable variant (``feed_variant`` compared exactly); all rows when None."""
    return raw if variant is None else raw.where(F.col("feed_variant") == F.lit(variant))


def stg_trips(raw_trips: DataFrame, variant: str | None = SUPPLEMENTED) -> DataFrame:
    """Typed trips of one timetable variant (the supplemented one by default)."""
    return timetable_variant(raw_trips, variant).select(
        "trip_id", "route_id", "service_id", "trip_headsign",
        whole_number("direction_id").alias("direction_id"),
        "shape_id",
        iso_instant("loaded_at_utc").alias("loaded_at_utc"),
    )


def stg_stop_times(raw_stop_times: DataFrame, variant: str | None = SUPPLEMENTED) -> DataFrame:
    """Typed stop times; the clock times stay text because they may pass 24:00."""
    return timetable_variant(raw_stop_times, variant).select(
        "trip_id", "stop_id", "arrival_time", "departure_time",
        whole_number("stop_sequence").alias("stop_sequence"),
        iso_instant("loaded_at_utc").alias("loaded_at_utc"),
    )


WEEKDAY_COLUMNS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def stg_calendar(raw_calendar: DataFrame) -> DataFrame:
    """Typed weekly service rules: seven 0/1 flags and an inclusive validity range."""
    return raw_calendar.select(
        "service_id",
        *[whole_number(day).alias(day) for day in WEEKDAY_COLUMNS],
        gtfs_date("start_date").alias("start_date"),
        gtfs_date("end_date").alias("end_date"),
        iso_instant("loaded_at_utc").alias("loaded_at_utc"),
    )


ADD_SERVICE = "add_service"
REMOVE_SERVICE = "remove_service"


def stg_calendar_dates(raw_calendar_dates: DataFrame) -> DataFrame:
    """Typed service exceptions; type 1 adds a service on a date, type 2 removes it."""
    exception_type = whole_number("exception_type")
    return raw_calendar_dates.select(
        "service_id",
        gtfs_date("date").alias("date"),
        exception_type.alias("exception_type"),
        F.when(exception_type == 1, F.lit(ADD_SERVICE))
        .when(exception_type == 2, F.lit(REMOVE_SERVICE))
        .alias("exception_action"),
        iso_instant("loaded_at_utc").alias("loaded_at_utc"),
    )


def stg_stop_updates(raw_updates: DataFrame) -> DataFrame:
    """Stored stop predictions with epochs as UTC instants and the service date parsed."""
    return raw_updates.select(
        "ingested_at_utc",
        epoch_instant("feed_generated_at_epoch").alias("feed_generated_at"),
        "entity_id", "trip_id", "route_id",
        gtfs_date("start_date").alias("start_date"),
        "start_time",
        epoch_instant("trip_update_timestamp_epoch").alias("trip_update_timestamp"),
        "stop_id",
        F.col("stop_sequence").cast("bigint").alias("stop_sequence"),
        epoch_instant("arrival_time_epoch").alias("arrival_time"),
        epoch_instant("departure_time_epoch").alias("departure_time"),
    )


def dim_routes(staged_routes: DataFrame) -> DataFrame:
    """Route dimension: staged routes without the load stamp."""
    return staged_routes.drop("loaded_at_utc")


def dim_stops(staged_stops: DataFrame) -> DataFrame:
    """Stop dimension: staged stops and stations without the load stamp."""
    return staged_stops.drop("loaded_at_utc")


def dim_trips(staged_trips: DataFrame) -> DataFrame:
    """Trip dimension: staged trips without the load stamp."""
    return staged_trips.select("trip_id", "trip_headsign", "route_id", "service_id", "shape_id", "direction_id")


def lookup_routes(raw_routes: DataFrame, route_ids: DataFrame | Iterable[str]) -> DataFrame:
    """ID and long name of the listed routes, compared exactly, repeats kept.

    ``route_ids`` is either a list of IDs or a one-column DataFrame of them
    (such as the dashboard scope); a DataFrame is applied as a semi join, so
    the list never passes through the driver.
    """
    routes = raw_routes.select("route_id", "route_long_name")
    if isinstance(route_ids, DataFrame):
        wanted = route_ids.select("route_id").where(F.col("route_id").isNotNull())
        return routes.join(wanted, "route_id", "left_semi")
    return routes.where(F.col("route_id").isin(list(route_ids)))
