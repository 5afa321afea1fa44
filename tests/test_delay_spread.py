"""Delay counts by the minute, stop series and prediction errors on rows worked out by hand (all made up)."""

from datetime import date

from headway.operators import diagnostics, marts, staging
from headway.sources.fact_store import FACT_SCHEMA
from headway.sources.tables import ROUTE_SCOPE, RT_STOP_UPDATES
from tests.builders import update, utc


def test_delays_are_counted_by_whole_minutes_rounded_down(spark):
    def row(route, arrival, delay):
        return ("t", "s", date(2026, 11, 1), "A", route, utc("2026-11-01T04:00:00"), utc(arrival), None, delay, None)

    # 05:30 and 06:30 UTC are both 01:30 in New York on the day its clocks go back.
    fact = spark.createDataFrame([
        row("Q", "2026-11-01T05:30:00", 0), row("Q", "2026-11-01T05:40:00", 59), row("Q", "2026-11-01T05:30:00", -1),
        row("Q", "2026-11-01T05:30:00", -60), row("Q", "2026-11-01T05:30:00", -61), row("Q", "2026-11-01T06:30:00", 60),
        row("Q", "2026-11-01T05:30:00", None), row("X", "2026-11-01T05:30:00", 0)], FACT_SCHEMA)
    found = marts.delay_histogram(fact, spark.createDataFrame([("Q",), ("Q",)], ROUTE_SCOPE))
    assert sorted((r.predicted_arrival_hour_ny, r.predicted_arrival_hour_ts_ny.hour, r.delay_minute, r.prediction_count)
                  for r in found.collect()) == [(1, 5, -2, 1), (1, 5, -1, 2), (1, 5, 0, 2), (1, 6, 1, 1)]


def test_stop_series_are_numbered_in_local_time_order(spark):
    mart = spark.createDataFrame([
        ("A", "Q", date(2026, 11, 2), 0, 1, 5.0), ("A", "Q", date(2026, 11, 1), 23, 0, None), ("B", "Q", date(2026, 11, 2), 7, 2, 1.0),
        ("A", "Q", None, None, 9, 1.0)],
        "stop_id string, route_id string, predicted_arrival_date_ny date, predicted_arrival_hour_ny int, prediction_count bigint, "
        "avg_predicted_delay_seconds double")
    found = marts.stop_route_delay_trend(mart).collect()
    assert sorted((r.stop_id, r.hour_index, r.predicted_arrival_hour_ny) for r in found) == [("A", 1, 23), ("A", 2, 0), ("B", 1, 7)]


def test_prediction_errors_are_measured_from_the_newest_capture(spark):
    day = "2026-11-02T"
    updates = spark.createDataFrame([
        update(f"{day}12:00:00", "t", "Q", "20261102", "A", f"{day}12:10:30"),  # 10 minutes ahead, 30 s too late
        update(f"{day}12:01:00", "t", "Q", "20261102", "A", f"{day}12:09:50"),  # 9 minutes ahead, 10 s too early
        update(f"{day}12:05:00", "t", "Q", "20261102", "A", f"{day}12:10:00"),  # newest: the stand-in for the arrival
        update(f"{day}12:00:00", "t", "Q", "20261102", "A", None),
        update(f"{day}12:00:00", "", "Q", "20261102", "A", f"{day}12:10:30"),
        update(f"{day}12:00:00", "u", "Q", "20261102", "A", f"{day}12:10:30"),  # predicted once: nothing to compare
    ], RT_STOP_UPDATES)
    found = diagnostics.prediction_error_by_lead_time(staging.stg_stop_updates(updates)).collect()
    assert sorted(map(tuple, found)) == [("Q", 5, 1, -10.0, 10.0), ("Q", 10, 1, 30.0, 30.0)]
