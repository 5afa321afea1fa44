"""A hand-worked end-to-end case: calendars, suffix matching, service time past 24:00, marts."""

from datetime import date
from decimal import Decimal

import pytest

from headway.plans.model import TransitModel
from tests.builders import LOADED, update, utc, write_tables


def golden_tables():
    trips = [
        ("G-SUN_057550_A..N54R", "A", "SUN", "North", "0", "", "supplemented", LOADED),
        ("G-WKD_057550_A..N54R", "A", "WKD", "North", "0", "", "supplemented", LOADED),
        ("G-SUN_150000_C..S04R", "C", "SUN", "South", "1", "", "supplemented", LOADED),
        ("G-XTRA_060000_H..N21R", "H", "XTRA", "North", "0", "", "supplemented", LOADED),
        ("R-SUN_057550_A..N54R", "A", "SUN", "North", "0", "", "regular", LOADED),
    ]
    stop_times = [
        ("G-SUN_057550_A..N54R", "A01N", "09:40:00", "09:40:00", "1", "supplemented", LOADED),
        ("G-SUN_057550_A..N54R", "A02N", "09:59:30", "09:59:30", "2", "supplemented", LOADED),
        ("G-WKD_057550_A..N54R", "A01N", "09:45:00", "09:45:00", "1", "supplemented", LOADED),
        ("G-SUN_150000_C..S04R", "A02S", "25:10:00", "25:10:00", "1", "supplemented", LOADED),
        ("G-XTRA_060000_H..N21R", "H01N", "10:00:00", "10:00:00", "1", "supplemented", LOADED),
    ]
    calendar = [
        ("WKD", "1", "1", "1", "1", "1", "0", "0", "20260901", "20260930", LOADED),
        ("SUN", "0", "0", "0", "0", "0", "0", "1", "20260901", "20260930", LOADED),
    ]
    calendar_dates = [
        ("WKD", "20260907", "2", LOADED),
        ("SUN", "20260907", "1", LOADED),
        ("XTRA", "20260908", "1", LOADED),
    ]
    updates = [
        update("2026-09-07 13:30:00", "057550_A..N54R", "A", "20260907", "A01N", "2026-09-07 13:41:00"),
        update("2026-09-07 13:30:00", "057550_A..N54R", "A", "20260907", "A02N", "2026-09-07 13:58:29"),
        update("2026-09-07 13:35:00", "057550_A..N54R", "A", "20260907", "A01N", "2026-09-07 13:41:01"),
        update("2026-09-07 13:35:00", "057550_A..N54R", "A", "20260907", "A02N", "2026-09-07 14:00:30"),
        update("2026-09-07 13:35:00", "057550_A..N54R", "A", "20260907", "ZZZN", "2026-09-07 14:05:00"),
        update("2026-09-07 13:35:00", "099999_E..S71R", "E", "20260907", "A02S", "2026-09-07 13:50:00"),
        update("2026-09-08 05:00:00", "150000_C..S04R", "C", "20260907", "A02S", "2026-09-08 05:12:00"),
        update("2026-09-08 13:40:00", "057550_A..N54R", "A", "20260908", "A01N", "2026-09-08 13:44:00"),
        update("2026-09-08 13:40:00", "060000_H..N21R", "H", "20260908", "H01N", "2026-09-08 14:00:00"),
    ]
    scope = [("A",), ("C",), ("E",)]
    return {
        "gtfs_trips": trips, "gtfs_stop_times": stop_times, "gtfs_calendar": calendar,
        "gtfs_calendar_dates": calendar_dates, "gtfs_rt_stop_updates": updates, "route_scope": scope,
    }


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    write_tables(spark, root, golden_tables())
    return TransitModel(spark, root)


def test_active_services(golden):
    rows = {(r.service_date, r.weekday_name, r.service_id) for r in golden.active_services_by_date.collect()}
    assert rows == {
        (date(2026, 9, 7), "Mon", "SUN"),
        (date(2026, 9, 8), "Tue", "WKD"),
        (date(2026, 9, 8), "Tue", "XTRA"),
    }


def test_matches(golden):
    matches = golden.realtime_trip_matches.collect()
    assert golden.realtime_trips.count() == 5
    assert len(matches) == 5
    matched = {(m.realtime_trip_id, m.realtime_trip_start_date, m.static_trip_id) for m in matches if m.match_status == "matched"}
    assert matched == {
        ("057550_A..N54R", date(2026, 9, 7), "G-SUN_057550_A..N54R"),
        ("150000_C..S04R", date(2026, 9, 7), "G-SUN_150000_C..S04R"),
        ("057550_A..N54R", date(2026, 9, 8), "G-WKD_057550_A..N54R"),
        ("060000_H..N21R", date(2026, 9, 8), "G-XTRA_060000_H..N21R"),
    }
    unmatched = [m for m in matches if m.match_status == "unmatched"]
    assert [(m.realtime_trip_id, m.static_trip_id, m.service_id) for m in unmatched] == [("099999_E..S71R", None, None)]


def test_fact_delays(golden):
    delays = sorted(r.predicted_delay_seconds for r in golden.fct_stop_predictions.collect())
    assert delays == sorted([60, -61, 61, 60, 120, -60, 0])
    after_midnight = golden.fct_stop_predictions.where("route_id = 'C'").first()
    assert after_midnight.scheduled_arrival_utc == utc("2026-09-08 05:10:00").replace(tzinfo=None)


def test_route_mart(golden):
    rows = {
        (r.route_id, r.predicted_arrival_date_ny, r.predicted_arrival_hour_ny): (
            r.prediction_count, r.avg_predicted_delay_seconds, r.median_predicted_delay_seconds,
            r.pct_predicted_late, r.pct_predicted_early, r.pct_roughly_on_time)
        for r in golden.route_delay_summary.collect()
    }
    D = Decimal
    assert rows == {
        ("A", date(2026, 9, 7), 9): (3, D("20.00"), D("60.00"), D("33.33"), D("33.33"), D("33.33")),
        ("A", date(2026, 9, 7), 10): (1, D("60.00"), D("60.00"), D("0.00"), D("0.00"), D("100.00")),
        ("A", date(2026, 9, 8), 9): (1, D("-60.00"), D("-60.00"), D("0.00"), D("0.00"), D("100.00")),
        ("C", date(2026, 9, 8), 1): (1, D("120.00"), D("120.00"), D("100.00"), D("0.00"), D("0.00")),
    }


def test_stop_marts(golden):
    assert golden.stop_route_delay_summary.count() == 5
    assert golden.stop_delay_summary.count() == 5
