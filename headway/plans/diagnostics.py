"""Diagnostic jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.operators import diagnostics, matching, staging
from headway.plans.model import TransitModel


def match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Matched and total live trips per route and service date."""
    return diagnostics.match_rate(TransitModel(spark, root).realtime_trip_matches)


def match_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Live trips with zero, one or several matching timetable trips."""
    return diagnostics.match_fanout(TransitModel(spark, root).realtime_trip_matches)


def compare_schedules(spark: SparkSession, root: str) -> DataFrame:
    """Match rate per route and date under the supplemented and the regular timetable."""
    supplemented = TransitModel(spark, root)
    regular = TransitModel(spark, root, variant=staging.REGULAR, live_trips=supplemented.realtime_trips)
    return diagnostics.compare_schedules(supplemented.realtime_trip_matches, regular.realtime_trip_matches)


def snapshot_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Captured snapshots per UTC hour against the expected twelve."""
    return diagnostics.snapshot_coverage(TransitModel(spark, root).raw_stop_updates)


def unknown_stops(spark: SparkSession, root: str) -> DataFrame:
    """Live stop IDs missing from the stops table or the timetable's stop times."""
    m = TransitModel(spark, root)
    return diagnostics.unknown_stops(m.stg_stop_updates, m.stg_stops, m.stg_stop_times)


def stop_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display labels that tell apart stops sharing one name."""
    return diagnostics.stop_labels(TransitModel(spark, root).dim_stops)


def start_time_drift(spark: SparkSession, root: str) -> DataFrame:
    """Live trips whose reported start_time changes between captures."""
    return diagnostics.start_time_drift(TransitModel(spark, root).stg_stop_updates)


def repeated_feed_epochs(spark: SparkSession, root: str) -> DataFrame:
    """Feed header times stored under more than one capture."""
    return diagnostics.repeated_feed_epochs(TransitModel(spark, root).raw_stop_updates)


def suffix_fanout_without_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Candidate counts of the suffix match on route alone, ignoring service dates."""
    m = TransitModel(spark, root)
    return diagnostics.suffix_fanout_without_calendar(m.stg_stop_updates, m.stg_trips)


def prediction_error_by_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """How far arrival predictions lie from the last one made, by route and time left until arrival."""
    return diagnostics.prediction_error_by_lead_time(TransitModel(spark, root).stg_stop_updates)


def feed_outages(spark: SparkSession, root: str) -> DataFrame:
    """Times of more than 15 minutes without a capture."""
    return diagnostics.feed_outages(TransitModel(spark, root).raw_stop_updates)


def delay_gain_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Where trains lose or make up time, by route and pair of successive stops."""
    return diagnostics.delay_gain_by_segment(TransitModel(spark, root).fct_stop_predictions)


def unmatched_trip_causes(spark: SparkSession, root: str) -> DataFrame:
    """Why live trips have no scheduled trip."""
    model = TransitModel(spark, root)
    regular = TransitModel(spark, root, variant=staging.REGULAR, live_trips=model.realtime_trips)
    return diagnostics.unmatched_trip_causes(
        model.realtime_trip_matches, regular.realtime_trip_matches, model.stg_stop_updates, model.stg_trips,
        model.active_static_trips, matching.live_id_lengths(model.realtime_trips))
