"""Edge rules on made-up rows: a stop visited twice, a service both added and removed, a shared suffix."""

from datetime import date

from headway.plans import checks
from headway.plans.model import TransitModel
from tests.builders import LOADED, update, write_tables


def base_tables(**overrides):
    tables = {
        "gtfs_routes": [("A", "LNR", "A", "Alpha", "", "1", "", "", "", "1", LOADED)],
        "gtfs_stops": [("S1", "One", "40.1", "-73.9", "0", "", LOADED), ("S2", "Two", "40.2", "-73.9", "0", "", LOADED)],
        "gtfs_trips": [("G-WKD_100_A", "A", "WKD", "h", "0", "", "supplemented", LOADED)],
        "gtfs_stop_times": [("G-WKD_100_A", "S1", "09:00:00", "09:00:00", "1", "supplemented", LOADED),
                            ("G-WKD_100_A", "S2", "09:05:00", "09:05:00", "2", "supplemented", LOADED)],
        "gtfs_calendar": [("WKD", "1", "1", "1", "1", "1", "0", "0", "20261001", "20261130", LOADED)],
        "gtfs_calendar_dates": [],
        "gtfs_rt_stop_updates": [update("2026-11-02 13:50:00", "100_A", "A", "20261102", "S1", "2026-11-02 14:01:00")],
        "route_scope": [("A",)],
    }
    tables.update(overrides)
    return tables


def test_stop_visited_twice_gives_two_comparisons_and_fails_the_grain(spark, tmp_path):
    root = str(tmp_path)
    loop_times = base_tables()["gtfs_stop_times"] + [
        ("G-WKD_100_A", "S1", "09:30:00", "09:30:00", "3", "supplemented", LOADED)]
    write_tables(spark, root, base_tables(gtfs_stop_times=loop_times))
    model = TransitModel(spark, root)
    assert sorted(r.predicted_delay_seconds for r in model.fct_stop_predictions.collect()) == [-1740, 60]
    assert [r.row_count for r in checks.fact_grain_check(spark, root).collect()] == [2]


def test_service_added_and_removed_on_one_date_is_inactive(spark, tmp_path):
    root = str(tmp_path)
    write_tables(spark, root, base_tables(
        gtfs_calendar=[],
        gtfs_calendar_dates=[("WKD", "20261102", "1", LOADED), ("WKD", "20261102", "2", LOADED)],
    ))
    model = TransitModel(spark, root)
    assert model.active_services_by_date.count() == 0
    cancelled = [tuple(r) for r in model.cancelled_services_by_date.collect()]
    assert cancelled == [(date(2026, 11, 2), "Mon", "WKD", False)]
    assert [r.row_count for r in checks.calendar_exception_grain_check(spark, root).collect()] == [2]
    assert model.fct_stop_predictions.count() == 0


def test_two_active_trips_sharing_the_suffix_fan_out(spark, tmp_path):
    root = str(tmp_path)
    trips = base_tables()["gtfs_trips"] + [("X-WKD_100_A", "A", "WKD", "h", "0", "", "supplemented", LOADED)]
    times = base_tables()["gtfs_stop_times"] + [("X-WKD_100_A", "S1", "09:02:00", "09:02:00", "1", "supplemented", LOADED)]
    write_tables(spark, root, base_tables(gtfs_trips=trips, gtfs_stop_times=times))
    model = TransitModel(spark, root)
    matched = {r.static_trip_id for r in model.realtime_trip_matches.collect()}
    assert matched == {"G-WKD_100_A", "X-WKD_100_A"}
    assert [r.row_count for r in checks.trip_match_grain_check(spark, root).collect()] == [2]
    assert sorted(r.predicted_delay_seconds for r in model.fct_stop_predictions.collect()) == [-60, 60]


def test_clock_values_have_no_limit_of_their_own(spark):
    from pyspark.sql import functions as F

    from headway.functions.clock import service_time_to_utc

    days = spark.createDataFrame([("2026-11-02", "20000000:00:00"), ("2026-11-02", "x:00:00")], "d string, t string")
    found = days.select(F.year(service_time_to_utc(F.col("d").cast("date"), "t", "America/New_York"))).collect()
    assert [row[0] for row in found] == [4308, None]


def test_ranking_tells_means_apart_after_the_eighteenth_place(spark):
    from headway.operators import marts

    high = 10**9 + 7
    totals = spark.createDataFrame([("low", high - 1, high), ("high", high, high + 1), ("minus", -1, 3)], "stop_id string, _sum long, _n long")
    assert [row[0] for row in totals.orderBy(*marts.by_exact_mean()).collect()] == ["high", "low", "minus"]
