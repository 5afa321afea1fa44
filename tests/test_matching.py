"""The suffix equi-join gives exactly the pairs of the plain ``endswith`` join."""

from datetime import date

from pyspark.sql import functions as F

from headway.operators import matching
from headway.plans.model import TransitModel
from tests.conftest import data_root, rows_of_spark

D1, D2 = date(2026, 11, 2), date(2026, 11, 3)


def plain_suffix_matches(live_trips, dated_trips):
    """The definition of the match: a live trip ID ends a timetable trip ID of its date and route."""
    live = live_trips.alias("live")
    static = dated_trips.alias("static")
    joined = live.join(
        static,
        (F.col("live.start_date") == F.col("static.service_date"))
        & (F.col("live.route_id") == F.col("static.route_id"))
        & F.col("static.trip_id").endswith(F.col("live.trip_id")),
        "left",
    )
    return joined.select(
        F.col("live.trip_id").alias("realtime_trip_id"),
        F.col("static.trip_id").alias("static_trip_id"),
        F.col("live.start_date").alias("realtime_trip_start_date"),
        F.col("live.route_id").alias("route_id"),
        F.col("static.service_id").alias("service_id"),
        F.when(F.col("static.trip_id").isNotNull(), F.lit(matching.MATCHED)).otherwise(F.lit(matching.UNMATCHED)).alias("match_status"),
    )


def test_adversarial_ids(spark):
    live = spark.createDataFrame([
        ("150_A", D1, "A"),       # ends two timetable IDs on D1 (no separator needed)
        ("", D1, "A"),            # empty ID matches every candidate of its date and route
        ("G_150_A_LONGER", D1, "A"),  # longer than every timetable ID
        ("50_a", D1, "A"),        # case differs: no match
        ("150_A", D2, "A"),       # other date: its own candidates only
        ("150_A", None, "A"),     # no date: unmatched
        ("150_A", D1, "B"),       # other route
        (None, D1, "A"),
    ], "trip_id string, start_date date, route_id string")
    dated = spark.createDataFrame([
        (D1, "G_150_A", "A", "WKD"), (D1, "X1150_A", "A", "WKD"), (D1, "G_250_A", "A", "WKD"),
        (D2, "G_150_A", "A", "SUN"), (D1, "G_150_A", "B", "WKD"), (D1, "G_150_A", "A", "WKD"),
    ], "service_date date, trip_id string, route_id string, service_id string")
    plain = rows_of_spark(plain_suffix_matches(live, dated))
    assert rows_of_spark(matching.realtime_trip_matches(live, dated)) == plain
    lengths = matching.live_id_lengths(live)
    assert rows_of_spark(matching.realtime_trip_matches(live, dated, lengths)) == plain
    assert sum(n for row, n in plain.items() if row[0] == "" and row[5] == "matched") == 4


def test_suffix_join_equals_plain_join_on_odd_tables(spark):
    model = TransitModel(spark, data_root("odd"))
    live, dated = model.realtime_trips, model.active_static_trips
    assert rows_of_spark(model.realtime_trip_matches) == rows_of_spark(plain_suffix_matches(live, dated))


def test_batch_fact_keeps_matches_seen_under_another_route(spark, tmp_path):
    """A batch's predictions join matches found from other captures of the same trip and date."""
    from pyspark.sql import functions as F

    from tests.builders import LOADED, update, write_tables

    root = str(tmp_path)
    write_tables(spark, root, {
        "gtfs_trips": [("G-WKD_100_A", "A", "WKD", "h", "0", "", "supplemented", LOADED),
                       ("G-WKD_100_B", "B", "WKD", "h", "0", "", "supplemented", LOADED)],
        "gtfs_stop_times": [("G-WKD_100_A", "S1", "09:00:00", "09:00:00", "1", "supplemented", LOADED),
                            ("G-WKD_100_B", "S1", "09:05:00", "09:05:00", "1", "supplemented", LOADED)],
        "gtfs_calendar": [("WKD", "1", "1", "1", "1", "1", "0", "0", "20261001", "20261130", LOADED)],
        "gtfs_calendar_dates": [],
        "gtfs_rt_stop_updates": [
            # the same (empty) live trip ID on one service date, reported under route A early and route B later
            update("2026-11-02 12:00:00", "", "A", "20261102", "S1", "2026-11-02 14:01:00"),
            update("2026-11-02 13:30:00", "", "B", "20261102", "S1", "2026-11-02 14:02:00"),
        ],
        "route_scope": [("A",)],
    })
    cutoff = F.col("ingested_at_utc") > F.lit("2026-11-02 13:00:00").cast("timestamp")
    full = TransitModel(spark, root)
    recent = full.raw.stop_updates.where(cutoff)
    batch = TransitModel(spark, root, fact_updates=recent).fct_stop_predictions
    expected = full.fct_stop_predictions.where(cutoff)
    assert rows_of_spark(batch) == rows_of_spark(expected)
    assert {r.static_trip_id for r in batch.collect()} == {"G-WKD_100_A", "G-WKD_100_B"}


def test_comparisons_are_shuffled_before_they_are_multiplied_out(spark):
    minutes, trips = 30, 40
    at = F.timestamp_seconds(F.lit(1793600000) + F.col("id") * 60)
    updates = spark.range(minutes).select(
        F.lit("").alias("trip_id"), F.lit(D1).alias("start_date"), F.lit("S").alias("stop_id"), at.alias("ingested_at_utc"),
        F.when(F.col("id") > 0, at).alias("arrival_time"))
    updates = updates.union(updates.limit(1))  # a capture stored twice counts twice
    schedule = spark.range(trips).select(
        F.lit("").alias("realtime_trip_id"), F.col("id").cast("string").alias("static_trip_id"), F.lit(D1).alias("realtime_trip_start_date"),
        F.lit("S").alias("stop_id"), F.lit("A").alias("route_id"), at.alias("scheduled_arrival_utc"))
    groups = matching.comparison_groups(updates, schedule)
    assert groups.count() == 1
    rows = rows_of_spark(matching.comparisons_of_groups(groups))
    assert sum(rows.values()) == (minutes + 1) * trips
    assert rows == rows_of_spark(matching.stop_prediction_comparisons(None, updates, None, "UTC", schedule=schedule))


def test_stored_fact_is_not_shuffled_after_it_is_multiplied_out(spark):
    model = TransitModel(spark, data_root("odd"))
    assert rows_of_spark(model.dated_fact) == rows_of_spark(model.fct_stop_predictions)
    plan = model.dated_fact._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("Generate inline") < plan.index("Sort [ingest_date")
