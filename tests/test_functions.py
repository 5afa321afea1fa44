"""Column expressions: service-time clocks, local hours, casts and the metric set."""

from datetime import date, datetime
from decimal import Decimal


from headway.functions.clock import local_date, local_hour, local_hour_start, service_time_to_utc
from headway.functions.metrics import summarize_delays
from headway.functions.parsing import coordinate, gtfs_date, whole_number

NY = "America/New_York"


def test_service_time_crosses_midnight_and_clock_changes(spark):
    cases = [
        (date(2026, 3, 7), "26:30:00", datetime(2026, 3, 8, 7, 30)),   # skipped local time moves forward
        (date(2026, 3, 8), "08:00:00", datetime(2026, 3, 8, 12, 0)),
        (date(2026, 10, 31), "25:30:00", datetime(2026, 11, 1, 5, 30)),  # repeated local time: first one
        (date(2026, 11, 1), "08:00:00", datetime(2026, 11, 1, 13, 0)),
        (date(2026, 9, 7), "25:10:00", datetime(2026, 9, 8, 5, 10)),
        (date(2026, 9, 7), "5:07:30", datetime(2026, 9, 7, 9, 7, 30)),
        (date(2026, 9, 7), "25:10", None),
        (date(2026, 9, 7), "", None),
        (date(2026, 9, 7), "xx:00:00", None),
        (date(2026, 9, 7), None, None),
    ]
    df = spark.createDataFrame([(d, t) for d, t, _ in cases], "d date, t string")
    got = [r.utc for r in df.select(service_time_to_utc("d", "t", NY).alias("utc")).collect()]
    assert got == [want for _, _, want in cases]


def test_route_hours_stay_apart_stop_hours_merge_on_autumn_change(spark):
    df = spark.createDataFrame([(datetime(2026, 11, 1, 5, 30),), (datetime(2026, 11, 1, 6, 30),)], "ts timestamp")
    rows = df.select(
        local_hour_start("ts", NY).alias("h"), local_date("ts", NY).alias("d"), local_hour("ts", NY).alias("hr")
    ).collect()
    assert [r.h for r in rows] == [datetime(2026, 11, 1, 5, 0), datetime(2026, 11, 1, 6, 0)]
    assert {(r.d, r.hr) for r in rows} == {(date(2026, 11, 1), 1)}


def test_text_casts(spark):
    df = spark.createDataFrame([(" 5", "40.5354356", "20261103"), ("11.5", "n/a", "20261131"),
                                ("n/a", "", "2026110"), ("", "1234.5", " 20261103"), (None, None, None)],
                               "i string, c string, d string")
    rows = df.select(whole_number("i").alias("i"), coordinate("c").alias("c"), gtfs_date("d").alias("d")).collect()
    assert [(r.i, r.c, r.d) for r in rows] == [
        (5, Decimal("40.535436"), date(2026, 11, 3)),
        (None, None, None), (None, None, None), (None, None, None), (None, None, None),
    ]


def metrics_of(spark, delays):
    df = spark.createDataFrame([("g", d) for d in delays], "g string, d long")
    return summarize_delays(df, ["g"], "d", 60).first()


def test_metric_set(spark):
    row = metrics_of(spark, [-61, -60, 0, 60, 61, 300, None])
    assert row.prediction_count == 6
    assert row.avg_predicted_delay_seconds == Decimal("50.00")
    assert row.median_predicted_delay_seconds == Decimal("30.00")
    assert row.pct_predicted_late == Decimal("33.33")
    assert row.pct_predicted_early == Decimal("16.67")
    assert row.pct_roughly_on_time == Decimal("50.00")


def test_mean_rounds_once_from_the_exact_quotient(spark):
    assert metrics_of(spark, [1] + [0] * 200).avg_predicted_delay_seconds == Decimal("0.00")
    assert metrics_of(spark, [2] + [1] * 199).avg_predicted_delay_seconds == Decimal("1.01")
    assert metrics_of(spark, [-1, -2]).avg_predicted_delay_seconds == Decimal("-1.50")
    assert metrics_of(spark, [-1, 0, 0, 0, 0, 0, 0, 0]).avg_predicted_delay_seconds == Decimal("-0.13")


def test_group_without_delays_has_null_metrics(spark):
    row = metrics_of(spark, [None, None])
    assert row.prediction_count == 0
    assert row.avg_predicted_delay_seconds is None
    assert row.median_predicted_delay_seconds is None
    assert row.pct_predicted_late is None
