"""Which services run on a date, worked out by hand for a few made-up services."""

from datetime import date

import pytest

from headway.operators import schedule

MON, TUE, SAT = date(2026, 11, 2), date(2026, 11, 3), date(2026, 11, 7)


@pytest.fixture(scope="module")
def calendar(spark):
    days = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
    rules = [
        ("work", 1, 1, 1, 1, 1, 0, 0, date(2026, 1, 1), date(2026, 12, 31)),
        ("ends-monday", 1, 1, 1, 1, 1, 1, 1, date(2026, 1, 1), MON),
        ("starts-tuesday", 1, 1, 0, 0, 0, 0, 0, TUE, SAT),
        ("no-end", 1, 1, 1, 1, 1, 1, 1, date(2026, 1, 1), None),
        ("flag-missing", None, 1, 0, 0, 0, 0, 0, date(2026, 1, 1), date(2026, 12, 31)),
    ]
    rules = spark.createDataFrame(rules, ", ".join(["service_id string", *(f"{d} int" for d in days), "start_date date", "end_date date"]))
    exceptions = spark.createDataFrame([
        ("event", MON, 1), ("work", MON, 2), ("both", TUE, 1), ("both", TUE, 2), ("work", SAT, 1), ("work", SAT, 1),
        ("ends-monday", SAT, 2), ("work", TUE, 3), ("event", None, 1), ("event", date(2026, 11, 4), 1),
    ], "service_id string, date date, exception_type int")
    seen = spark.createDataFrame([(MON,), (TUE,), (SAT,), (SAT,), (None,)], "start_date date")
    return schedule.realtime_dates(seen), rules, exceptions


def test_observed_dates_have_their_weekday(calendar):
    assert sorted(map(tuple, calendar[0].collect())) == [(MON, "Mon"), (TUE, "Tue"), (SAT, "Sat")]


def test_weekly_rules_include_both_ends_of_their_range(calendar):
    dates, rules, _ = calendar
    assert sorted(map(tuple, schedule.weekly_services_by_date(dates, rules).collect())) == [
        (MON, "Mon", "ends-monday"), (MON, "Mon", "work"),
        (TUE, "Tue", "flag-missing"), (TUE, "Tue", "starts-tuesday"), (TUE, "Tue", "work")]


def test_removals_beat_weekly_rules_and_additions(calendar):
    dates, rules, exceptions = calendar
    assert sorted(map(tuple, schedule.added_services_by_date(dates, exceptions).collect())) == [
        (MON, "Mon", "event"), (TUE, "Tue", "both"), (SAT, "Sat", "work")]
    assert sorted(map(tuple, schedule.cancelled_services_by_date(dates, rules, exceptions).collect())) == [
        (MON, "Mon", "work", True), (TUE, "Tue", "both", False)]
    assert sorted(map(tuple, schedule.active_services_by_date(dates, rules, exceptions).collect())) == [
        (MON, "Mon", "ends-monday"), (MON, "Mon", "event"),
        (TUE, "Tue", "flag-missing"), (TUE, "Tue", "starts-tuesday"), (TUE, "Tue", "work"), (SAT, "Sat", "work")]
