"""Stored fact: strict lookback cutoff, keyed merge, rejected duplicates, empty targets, reruns."""

from collections import Counter
from datetime import date, datetime, timezone

import pytest

from pyspark.sql import functions as F

from headway.operators import matching
from headway.operators.facts import FACT_COLUMNS, fact_of_groups, groups_of_fact
from headway.sources import fact_store

SCHEMA = ("realtime_trip_id string, static_trip_id string, realtime_trip_start_date date, stop_id string, "
          "route_id string, ingested_at_utc timestamp, predicted_arrival_time timestamp, "
          "scheduled_arrival_utc timestamp, predicted_delay_seconds bigint")


def fact_row(trip, stop, ingested, delay):
    return (trip, "S-" + trip, date(2026, 11, 2), stop, "Q", ingested, ingested, ingested, delay)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def stored(spark, path):
    return sorted(tuple(r) for r in fact_store.read_fact(spark, path).collect())


def test_lookback_cutoff_is_strict(spark, scratch):
    target = f"{scratch}/fact"
    fact_store.write_full_fact(frame(spark, [fact_row("t", "s", datetime(2026, 11, 2, 12, 0), 1)]), target)
    cutoff = fact_store.lookback_cutoff(spark, target)
    assert cutoff == datetime(2026, 11, 2, 11, 0, tzinfo=timezone.utc)
    source = frame(spark, [fact_row("t", "a", datetime(2026, 11, 2, 11, 0, 0), 1),
                           fact_row("t", "b", datetime(2026, 11, 2, 11, 0, 1), 1)])
    assert [r.stop_id for r in fact_store.after_cutoff(source, cutoff).collect()] == ["b"]


def test_empty_or_missing_target_takes_everything(spark, scratch):
    assert fact_store.lookback_cutoff(spark, f"{scratch}/missing") is None
    empty = f"{scratch}/empty"
    fact_store.write_full_fact(frame(spark, []), empty)
    assert fact_store.lookback_cutoff(spark, empty) is None


def test_merge_replaces_by_key_keeps_others_and_rejects_duplicates(spark, scratch):
    target = f"{scratch}/fact"
    day1, day2 = datetime(2026, 11, 1, 9, 0), datetime(2026, 11, 2, 9, 0)
    fact_store.write_full_fact(frame(spark, [
        fact_row("old", "s", day1, 5),          # untouched date: kept
        fact_row("k", "s", day2, 10),           # replaced by the batch
        fact_row("k", "s", day2, 11),           # a repeated target key is replaced whole
        fact_row("gone", "s", day2, 7),         # absent upstream: kept, never deleted
        fact_row("dup", "s", day2, 1),          # its batch key is repeated: left as it is
    ]), target)
    batch = frame(spark, [
        fact_row("k", "s", day2, 20),
        fact_row("new", "s", day2, 30),
        fact_row("dup", "s", day2, 2),
        fact_row("dup", "s", day2, 3),
    ])
    outcome = fact_store.merge_fact(spark, target, batch, f"{scratch}/rejects", f"{scratch}/work1")
    assert outcome.touched_dates == [date(2026, 11, 2)]
    assert outcome.rejected_rows == 2
    expected = sorted([
        fact_row("old", "s", day1, 5), fact_row("k", "s", day2, 20), fact_row("gone", "s", day2, 7),
        fact_row("dup", "s", day2, 1), fact_row("new", "s", day2, 30),
    ])
    assert stored(spark, target) == expected
    assert spark.read.parquet(f"{scratch}/rejects").count() == 2

    fact_store.merge_fact(spark, target, batch, f"{scratch}/rejects", f"{scratch}/work2")
    assert stored(spark, target) == expected


def test_merge_into_missing_target_is_a_first_load(spark, scratch):
    target = f"{scratch}/fact"
    rows = [fact_row("a", "s", datetime(2026, 11, 2, 9, 0), 1)]
    fact_store.merge_fact(spark, target, frame(spark, rows), f"{scratch}/rejects", f"{scratch}/work")
    assert stored(spark, target) == rows


def test_full_refresh_replaces_everything(spark, scratch):
    target = f"{scratch}/fact"
    fact_store.write_full_fact(frame(spark, [fact_row("a", "s", datetime(2026, 11, 1, 9, 0), 1)]), target)
    fact_store.write_full_fact(frame(spark, [fact_row("b", "s", datetime(2026, 11, 2, 9, 0), 2)]), target)
    assert [r[0] for r in stored(spark, target)] == ["b"]
    assert fact_store.read_fact(spark, target).columns == list(FACT_COLUMNS)


@pytest.mark.parametrize("hours_late", [0, 2])
def test_incremental_equals_full_when_rows_arrive_within_the_lookback(spark, scratch, hours_late):
    """Rows later than the lookback stay missing after an incremental refresh; others match a full rebuild."""
    target = f"{scratch}/fact"
    base = datetime(2026, 11, 2, 12, 0)
    fact_store.write_full_fact(frame(spark, [fact_row("a", "s", base, 1)]), target)
    late = datetime(2026, 11, 2, 12 - hours_late, 30)
    upstream = frame(spark, [fact_row("a", "s", base, 1), fact_row("b", "s", late, 2)])
    batch = fact_store.after_cutoff(upstream, fact_store.lookback_cutoff(spark, target))
    fact_store.merge_fact(spark, target, batch, f"{scratch}/rejects", f"{scratch}/work")
    ids = [r[0] for r in stored(spark, target)]
    assert ids == (["a", "b"] if hours_late == 0 else ["a"])


def test_refresh_after_a_merge_that_stopped_half_way_takes_in_all_rows(spark, scratch, monkeypatch):
    """The swap dies after the newest date; the next lookback still starts where the fact was whole."""
    target = f"{scratch}/fact"
    old, first, last = (fact_row(trip, "s", datetime(2026, 11, day, 9, 30), 1) for trip, day in (("a", 2), ("b", 3), ("c", 5)))
    fact_store.write_full_fact(frame(spark, [old]), target)
    upstream = frame(spark, [old, first, last])
    swap = fact_store._swap_in

    def stops(merged, path):
        swap(merged.where("ingest_date = '2026-11-05'"), path)
        raise RuntimeError("lost")

    def refresh():
        batch = fact_store.after_cutoff(upstream, fact_store.lookback_cutoff(spark, target))
        fact_store.merge_fact(spark, target, batch, f"{scratch}/rejects", f"{scratch}/work")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(fact_store, "_swap_in", stops)
        refresh()
    assert [r[0] for r in stored(spark, target)] == ["a", "c"]
    refresh()
    assert stored(spark, target) == [old, first, last]
    assert fact_store.lookback_cutoff(spark, target) == datetime(2026, 11, 5, 8, 30, tzinfo=timezone.utc)


def groups_of_a_day(spark, minutes, trips):
    """One stop's predictions without a trip ID, a minute apart, beside all trips of the day."""
    at = F.timestamp_seconds(F.lit(1793600000) + F.col("id") * 60)
    updates = spark.range(minutes).select(
        F.lit("").alias("trip_id"), F.lit(date(2026, 11, 2)).alias("start_date"), F.lit("S").alias("stop_id"),
        at.alias("ingested_at_utc"), F.when(F.col("id") > 0, at).alias("arrival_time"))
    schedule = spark.range(trips).select(
        F.lit("").alias("realtime_trip_id"), F.col("id").cast("string").alias("static_trip_id"),
        F.lit(date(2026, 11, 2)).alias("realtime_trip_start_date"), F.lit("S").alias("stop_id"), F.lit("A").alias("route_id"),
        at.alias("scheduled_arrival_utc"))
    return matching.comparison_groups(updates, schedule)


def test_stored_fact_is_as_large_as_its_sources_not_their_product(spark, scratch):
    groups, target = groups_of_a_day(spark, 50, 3000), f"{scratch}/fact"
    fact_store.write_full_fact(groups, target)
    held = fact_store.read_groups(spark, target).agg(F.sum(F.size("predicted") + F.size("scheduled")), F.max(F.size("scheduled"))).first()
    assert held[0] <= 3 * 50 + 3000 and held[1] <= matching.SCHEDULED_IN_GROUP
    rows = fact_store.read_fact(spark, target)
    assert (rows.count(), rows.distinct().count(), rows.where("predicted_delay_seconds is null").count()) == (150_000, 150_000, 3000)


def test_merging_groups_equals_merging_their_rows(spark, scratch):
    """Some keys of the batch are repeated through the schedule, some across service dates, and some not."""
    noon = datetime(2026, 11, 2, 12, 0)
    single = frame(spark, [fact_row("a", "S", noon, 1), fact_row("b", "S", noon, 2), *[(None, *fact_row("n", "S", noon, delay)[1:]) for delay in (3, 4)]])
    other_day = single.where("realtime_trip_id = 'b'").withColumn("realtime_trip_start_date", F.lit(date(2026, 11, 3)))
    batch = groups_of_a_day(spark, 3, 4).unionByName(groups_of_fact(single.unionByName(other_day)))
    found = []
    for name, form in (("groups", batch), ("rows", fact_of_groups(batch))):
        fact_store.write_full_fact(frame(spark, [fact_row("a", "S", noon, 9), fact_row("b", "S", noon, 9)]), f"{scratch}/{name}")
        outcome = fact_store.merge_fact(spark, f"{scratch}/{name}", form, f"{scratch}/{name}_rejects", f"{scratch}/work")
        found.append((outcome, *[Counter(tuple(r) for r in fact_store.read_fact(spark, f"{scratch}/{part}").collect())
                                 for part in (name, f"{name}_rejects")]))
    assert found[0] == found[1]
    assert found[0][0].rejected_rows == 14
    assert sorted((row[0] or "", row[8]) for row in found[0][1].elements()) == [("", 3), ("", 4), ("a", 1), ("b", 9)]
