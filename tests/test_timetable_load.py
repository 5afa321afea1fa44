"""Timetable files: read by header name, empty fields kept as '', one stamp per run."""

import os
from datetime import datetime, timezone

import pytest

from headway.sources import static_files


def write_text(path, text):
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


def test_csv_by_header_with_bom_quotes_newlines_and_extra_columns(spark, scratch):
    path = f"{scratch}/routes.txt"
    write_text(path, "﻿route_long_name,route_id,agency_id,route_short_name,route_desc,route_type,route_url,"
                     "route_color,route_text_color,route_sort_order,extra\n"
                     '"Say ""hi""",A,LNR,A,"two\nlines",1,,FF0000,000000,,zzz\n')
    row = static_files.read_static_csv(spark, path, "routes").first()
    assert row.route_id == "A"
    assert row.route_long_name == 'Say "hi"'
    assert row.route_desc == "two\nlines"
    assert row.route_url == ""
    assert row.route_sort_order == ""
    assert "extra" not in row.asDict()


def test_missing_column_fails_before_any_write(spark, scratch):
    path = f"{scratch}/trips.txt"
    write_text(path, "route_id,trip_id,service_id\nA,T1,WKD\n")
    with pytest.raises(static_files.MissingColumnsError):
        static_files.read_static_csv(spark, path, "trips")

    good = spark.createDataFrame([("1", "LNR", "1", "n", "", "1", "", "", "", "")],
                                 ", ".join(f"{c} string" for c in static_files.REQUIRED_COLUMNS["routes"]))
    short = spark.createDataFrame([("T1",)], "trip_id string")
    with pytest.raises(static_files.MissingColumnsError):
        static_files.load_static_timetable(spark, {"routes": good, "trips": short}, f"{scratch}/out",
                                           datetime(2026, 10, 1, tzinfo=timezone.utc))
    import os
    assert not os.path.exists(f"{scratch}/out/routes")


def test_load_stamps_one_instant_and_types_the_tables(spark, scratch):
    routes = spark.createDataFrame([("1", "LNR", "1", "n", "", "1 ", "", "", "", "11.5"),
                                    ("1", "LNR", "1", "n", "", "2", "", "", "", "3")],
                                   ", ".join(f"{c} string" for c in static_files.REQUIRED_COLUMNS["routes"]))
    dates = spark.createDataFrame([("WKD", "20261131", "2")], "service_id string, date string, exception_type string")
    stamp = datetime(2026, 10, 18, 22, 14, 7, 512034, tzinfo=timezone.utc)
    summary = static_files.load_static_timetable(spark, {"routes": routes, "calendar_dates": dates}, scratch, stamp)
    assert {tuple(r) for r in summary.collect()} == {("routes", 2), ("calendar_dates", 1)}
    staged = static_files.read_staged(spark, scratch, "routes").collect()
    assert sorted((r.route_type, r.route_sort_order or 0) for r in staged) == [(1, 0), (2, 3)]
    assert {r.loaded_at_utc for r in staged} == {datetime(2026, 10, 18, 22, 14, 7, 512034)}
    cd = static_files.read_staged(spark, scratch, "calendar_dates").first()
    assert (cd.date, cd.exception_type, cd.exception_action) == (None, 2, "remove_service")


def test_route_scope_seed_and_schedule_sources(spark, scratch):
    from headway.sources import tables
    from tests.conftest import data_root

    write_text(f"{scratch}/scope.csv", "route_id\nQ\nT\nV\n")
    assert [r.route_id for r in tables.read_route_scope(spark, f"{scratch}/scope.csv").collect()] == ["Q", "T", "V"]

    root = data_root("sf0.001")
    trips = tables.read_table(spark, root, "gtfs_trips")
    regular = tables.read_schedule_source(spark, root, "gtfs_trips", "regular")
    supplemented = tables.read_schedule_source(spark, root, "gtfs_trips")
    assert regular.count() + supplemented.count() == trips.count()
    assert {r.feed_variant for r in regular.select("feed_variant").distinct().collect()} == {"regular"}
    assert tables.read_schedule_source(spark, root, "gtfs_routes").count() == tables.read_table(spark, root, "gtfs_routes").count()


def test_a_folder_of_text_files_is_loaded_whole_or_not_at_all(spark, scratch):
    from headway.plans.timetable import load_timetable_folder
    from headway.sources.static_files import REQUIRED_COLUMNS, MissingColumnsError
    from headway.sources.tables import RawTables

    def deliver(folder, missing=None):
        os.makedirs(folder)
        for table, columns in REQUIRED_COLUMNS.items():
            columns = [c for c in columns if c != missing]
            # A made-up row: blanks, doubled quotes, a comma and a line break belong to the field.
            with open(f"{folder}/{table}.txt", "w", encoding="utf-8-sig") as file:
                file.write(",".join(columns) + "\n" + ",".join(['" a ""b"",\nc "'] + [""] * (len(columns) - 1)) + "\n")
        return folder

    load_timetable_folder(spark, deliver(f"{scratch}/good"), f"{scratch}/raw")
    raw = RawTables(spark, f"{scratch}/raw")
    before = raw.routes.collect()
    assert [(r.route_id, r.agency_id) for r in before] == [(' a "b",\nc ', "")]
    with pytest.raises(MissingColumnsError, match="service_id"):
        load_timetable_folder(spark, deliver(f"{scratch}/bad", missing="service_id"), f"{scratch}/raw")
    assert raw.routes.collect() == before
