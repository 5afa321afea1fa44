"""Jobs that return one model of the transit star schema.

Each function takes ``(spark, root)`` with ``root`` the folder of raw tables
and returns the model as a lazy DataFrame.  The marts are checked against
their published contracts before they are returned.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from headway.operators import marts, quality, staging
from headway.plans.contracts import MART_CONTRACTS
from headway.plans.model import TransitModel


# staging
def stg_routes(spark: SparkSession, root: str) -> DataFrame:
    """Typed route rows, one per raw row."""
    return TransitModel(spark, root).stg_routes


def stg_stops(spark: SparkSession, root: str) -> DataFrame:
    """Typed stop and station rows with decimal coordinates."""
    return TransitModel(spark, root).stg_stops


def stg_trips(spark: SparkSession, root: str) -> DataFrame:
    """Typed trips of the supplemented timetable."""
    return TransitModel(spark, root).stg_trips


def stg_stop_times(spark: SparkSession, root: str) -> DataFrame:
    """Typed stop times of the supplemented timetable; clock times stay text."""
    return TransitModel(spark, root).stg_stop_times


def stg_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Typed weekly service rules."""
    return TransitModel(spark, root).stg_calendar


def stg_calendar_dates(spark: SparkSession, root: str) -> DataFrame:
    """Typed service exceptions with an action label."""
    return TransitModel(spark, root).stg_calendar_dates


def stg_stop_updates(spark: SparkSession, root: str) -> DataFrame:
    """Stored stop predictions with UTC instants and a parsed service date."""
    return TransitModel(spark, root).stg_stop_updates


# dimensions
def dim_routes(spark: SparkSession, root: str) -> DataFrame:
    """Route dimension."""
    return TransitModel(spark, root).dim_routes


def dim_stops(spark: SparkSession, root: str) -> DataFrame:
    """Stop dimension."""
    return TransitModel(spark, root).dim_stops


def dim_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trip dimension."""
    return TransitModel(spark, root).dim_trips


def lookup_routes(spark: SparkSession, root: str, route_ids: Iterable[str] = ("Q", "T", "V")) -> DataFrame:
    """ID and long name of the given routes."""
    return staging.lookup_routes(TransitModel(spark, root).raw.routes, route_ids)


# service calendar
def realtime_dates(spark: SparkSession, root: str) -> DataFrame:
    """Service dates seen in the live feed, with weekday name."""
    return TransitModel(spark, root).realtime_dates


def weekly_services_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Services whose weekly rule runs on each observed date."""
    return TransitModel(spark, root).weekly_services_by_date


def added_services_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Services added by an exception on each observed date."""
    return TransitModel(spark, root).added_services_by_date


def cancelled_services_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Services that would run on an observed date but are removed by an exception."""
    return TransitModel(spark, root).cancelled_services_by_date


def active_services_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Services that run on each observed service date."""
    return TransitModel(spark, root).active_services_by_date


# matching
def active_static_trips(spark: SparkSession, root: str) -> DataFrame:
    """Timetable trips dated with each active service date."""
    return TransitModel(spark, root).active_static_trips


def realtime_trips(spark: SparkSession, root: str) -> DataFrame:
    """Distinct live trips."""
    return TransitModel(spark, root).realtime_trips


def realtime_trip_matches(spark: SparkSession, root: str) -> DataFrame:
    """Live trips resolved to timetable trips, unmatched ones kept."""
    return TransitModel(spark, root).realtime_trip_matches


def stop_prediction_comparisons(spark: SparkSession, root: str) -> DataFrame:
    """Live predictions of matched trips beside their scheduled arrivals."""
    return TransitModel(spark, root).stop_prediction_comparisons


def fct_stop_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The stop-prediction fact over the whole history."""
    return TransitModel(spark, root).fct_stop_predictions


# marts
def route_delay_summary(spark: SparkSession, root: str) -> DataFrame:
    """Hourly delay metrics per in-scope route, contract-checked."""
    mart = TransitModel(spark, root).route_delay_summary
    return quality.enforce_contract(mart, marts.ROUTE_MART, MART_CONTRACTS[marts.ROUTE_MART])


def stop_route_delay_summary(spark: SparkSession, root: str) -> DataFrame:
    """Hourly delay metrics per stop and in-scope route, contract-checked."""
    mart = TransitModel(spark, root).stop_route_delay_summary
    return quality.enforce_contract(mart, marts.STOP_ROUTE_MART, MART_CONTRACTS[marts.STOP_ROUTE_MART])


def stop_delay_summary(spark: SparkSession, root: str) -> DataFrame:
    """Hourly delay metrics per stop across in-scope routes, contract-checked."""
    mart = TransitModel(spark, root).stop_delay_summary
    return quality.enforce_contract(mart, marts.STOP_MART, MART_CONTRACTS[marts.STOP_MART])


# dashboard
def top_stop_routes(spark: SparkSession, root: str) -> DataFrame:
    """The ten stop-route pairs with the highest mean delay."""
    model = TransitModel(spark, root)
    return marts.top_stop_routes(model.scoped_fact, model.route_scope, 10)


def top_stops(spark: SparkSession, root: str) -> DataFrame:
    """The ten stops with the highest mean delay across in-scope routes."""
    model = TransitModel(spark, root)
    return marts.top_stops(model.scoped_fact, model.route_scope, 10)


def hourly_route_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each in-scope route's hourly delay series in time order."""
    return marts.hourly_route_trend(route_delay_summary(spark, root))


def approx_route_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate delay quartiles per in-scope route and local hour."""
    model = TransitModel(spark, root)
    return marts.approx_route_delay_quantiles(model.scoped_fact, model.route_scope, model.tz)


def stop_route_delay_trend(spark: SparkSession, root: str) -> DataFrame:
    """The hourly delay series of each stop and in-scope route in time order."""
    return marts.stop_route_delay_trend(stop_route_delay_summary(spark, root))


def delay_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Predicted delays per in-scope route and local hour, counted by the minute."""
    model = TransitModel(spark, root)
    return marts.delay_histogram(model.scoped_fact, model.route_scope, model.tz)


def delay_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Delay metrics for every mix of one or all routes, local dates and hours of the day."""
    model = TransitModel(spark, root)
    return marts.delay_rollups(model.scoped_fact, model.route_scope, model.tz, model.tolerance)
