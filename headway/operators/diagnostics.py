"""Diagnostic analyses over the live feed, the matches and the fact.

They answer the questions that come up when operating the pipeline: how
many live trips match, how many candidates a match has, whether a timetable
variant matches better, where the stored fact lags its source, whether
snapshots are missing, which live stops are unknown, and whether feed fields
drift or repeat.  Counts of distinct values are taken in two aggregation
steps (distinct first, then count), which keeps hot groups cheap: each step
combines partial results map-side before the shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.operators.facts import DIGEST_PRIME, FACT_COLUMNS, TRIP_STOP, digest_of_groups, fact_of_groups
from headway.operators.matching import MATCHED, trip_id_suffixes

BUCKETS = ("none", "one", "several")


def _bucket_rows(per_item: DataFrame, count_column: str, extra_sums: dict[str, str] | None = None) -> DataFrame:
    """Exactly three rows -- none, one, several -- counting items by ``count_column`` (0, 1, 2+)."""
    c = F.col(count_column)
    extra_sums = extra_sums or {}
    conditions = {"none": c == 0, "one": c == 1, "several": c >= 2}
    aggregates = []
    for bucket, cond in conditions.items():
        aggregates.append(F.count_if(cond).alias(f"{bucket}__items"))
        for name, column in extra_sums.items():
            aggregates.append(F.coalesce(F.sum(F.when(cond, F.col(column))), F.lit(0)).alias(f"{bucket}__{name}"))
    totals = per_item.agg(*aggregates)
    fields = ["items", *extra_sums]
    stack_args = ", ".join(
        f"'{bucket}', " + ", ".join(f"`{bucket}__{field}`" for field in fields) for bucket in BUCKETS
    )
    return totals.select(F.expr(f"stack(3, {stack_args}) AS (match_bucket, {', '.join(fields)})"))


def match_rate(matches: DataFrame) -> DataFrame:
    """Matched and total live trips per route and service date; several candidates count once."""
    per_trip = matches.groupBy("route_id", "realtime_trip_start_date", "realtime_trip_id").agg(
        F.max(F.col("match_status") == MATCHED).alias("is_matched")
    )
    return per_trip.groupBy("route_id", "realtime_trip_start_date").agg(
        F.count_if(F.col("is_matched") & F.col("realtime_trip_id").isNotNull()).cast("bigint").alias("matched_trips"),
        F.count("realtime_trip_id").cast("bigint").alias("total_trips"),
    ).select(
        "route_id", F.col("realtime_trip_start_date").alias("service_date"), "matched_trips", "total_trips"
    )


def match_fanout(matches: DataFrame) -> DataFrame:
    """How many live trips have zero, one or several matching timetable trips.

    The matches hold exactly one group per live trip (trip, date, route), so
    the candidate count is a count of matched rows per group.
    """
    per_trip = matches.groupBy("realtime_trip_id", "realtime_trip_start_date", "route_id").agg(
        F.count_if(F.col("match_status") == MATCHED).alias("candidates")
    )
    return _bucket_rows(per_trip, "candidates").select(
        "match_bucket", F.col("items").cast("bigint").alias("live_trips")
    )


def compare_schedules(supplemented_matches: DataFrame, regular_matches: DataFrame) -> DataFrame:
    """Per route and date: live trips, and those matched under each timetable variant."""
    def flags(matches: DataFrame, column: str, other: str) -> DataFrame:
        return matches.select(
            "route_id", "realtime_trip_start_date", "realtime_trip_id",
            (F.col("match_status") == MATCHED).alias(column), F.lit(False).alias(other),
        )

    both = flags(supplemented_matches, "in_supplemented", "in_regular").unionByName(
        flags(regular_matches, "in_regular", "in_supplemented")
    )
    per_trip = both.groupBy("route_id", "realtime_trip_start_date", "realtime_trip_id").agg(
        F.max("in_supplemented").alias("in_supplemented"), F.max("in_regular").alias("in_regular")
    )
    has_id = F.col("realtime_trip_id").isNotNull()
    return per_trip.groupBy("route_id", "realtime_trip_start_date").agg(
        F.count("realtime_trip_id").cast("bigint").alias("total_trips"),
        F.count_if(F.col("in_supplemented") & has_id).cast("bigint").alias("matched_supplemented"),
        F.count_if(F.col("in_regular") & has_id).cast("bigint").alias("matched_regular"),
    ).select(
        "route_id", F.col("realtime_trip_start_date").alias("service_date"),
        "total_trips", "matched_supplemented", "matched_regular",
    )


def reconcile_fact(upstream_counts: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Upstream against stored fact rows per route and service date, showing where a backfill is due.

    Takes the ``fact_rows`` of each route and date on both sides.  They are unioned, so one
    aggregation (NULL dates grouping together) replaces a full outer join.
    """
    keys = ["route_id", "realtime_trip_start_date"]
    none = F.lit(0).cast("bigint")
    sides = upstream_counts.select(*keys, F.col("fact_rows").alias("_up"), none.alias("_st")).unionByName(
        stored_counts.select(*keys, none.alias("_up"), F.col("fact_rows").alias("_st")))
    counts = sides.groupBy(*keys).agg(F.sum("_up").alias("upstream_rows"), F.sum("_st").alias("stored_rows"))
    return counts.select(*keys, "upstream_rows", "stored_rows",
                         (F.col("upstream_rows") - F.col("stored_rows")).alias("missing_rows"))


def snapshot_coverage(raw_updates: DataFrame, expected_per_hour: int = 12) -> DataFrame:
    """Captured snapshots per UTC hour from the first to the last, empty hours included."""
    captures = raw_updates.select("ingested_at_utc").where(F.col("ingested_at_utc").isNotNull()).distinct()
    per_hour = captures.groupBy(F.date_trunc("hour", "ingested_at_utc").alias("hour_start_utc")).agg(
        F.count(F.lit(1)).cast("bigint").alias("snapshots")
    )
    span = per_hour.agg(F.min("hour_start_utc").alias("first"), F.max("hour_start_utc").alias("last"))
    hours = span.select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour_start_utc")
    )
    return hours.join(per_hour, "hour_start_utc", "left").select(
        "hour_start_utc",
        F.coalesce("snapshots", F.lit(0)).cast("bigint").alias("snapshots"),
        F.lit(expected_per_hour).cast("int").alias("expected_snapshots"),
    )


def feed_outages(raw_updates: DataFrame, late_after_seconds: int = 900, due_every_seconds: int = 300) -> DataFrame:
    """Gaps of more than ``late_after_seconds`` between successive captures, and the captures missed in each.

    A capture is due in every clock slot of ``due_every_seconds``.  Only distinct capture
    instants, a few hundred a day, are put in order.
    """
    captures = raw_updates.select(F.unix_micros("ingested_at_utc").alias("last")).where("last is not null").distinct()
    gaps = captures.withColumn("next", F.lead("last").over(Window.orderBy("last"))).where(
        F.col("next") - F.col("last") > late_after_seconds * 1_000_000)
    slot = lambda instant: F.floor(F.col(instant) / (due_every_seconds * 1_000_000))
    return gaps.select(
        F.timestamp_micros("last").alias("last_capture_utc"), F.timestamp_micros("next").alias("next_capture_utc"),
        F.expr("(next - last) div 1000000").alias("outage_seconds"),
        (slot("next") - slot("last") - 1).cast("bigint").alias("missed_captures"),
    )


def fact_row_differences(upstream_groups: DataFrame, stored_groups: DataFrame) -> DataFrame:
    """Distinct fact rows that upstream and the stored fact hold a different number of times, with both numbers.

    Both facts are given as groups (see ``matching.comparison_groups``), however each is
    grouped.  Both sides of a trip, stop and day of capture are brought together as groups
    and summed up to a digest; only where the digests differ are the rows made and counted,
    in the tasks that hold them already.
    """
    place = F.xxhash64(*TRIP_STOP, "ingest_date").alias("_place")
    tagged = upstream_groups.select("*", place, F.lit(1).alias("_side")).unionByName(
        stored_groups.select("*", place, F.lit(-1).alias("_side")))
    digest = F.sum(F.col("_side") * digest_of_groups()).over(Window.partitionBy("_place"))
    differing = tagged.withColumn("_digest", digest).where(F.col("_digest") % F.lit(DIGEST_PRIME).cast("decimal(19,0)") != 0)
    counts = fact_of_groups(differing, "_place", "_side").groupBy("_place", *FACT_COLUMNS).agg(
        F.count_if(F.col("_side") > 0).alias("upstream_copies"), F.count_if(F.col("_side") < 0).alias("stored_copies"))
    return counts.where("upstream_copies <> stored_copies").drop("_place")


def delay_gain_by_segment(fact: DataFrame) -> DataFrame:
    """Mean delay gained from each stop to the train's next one, by route; positive where trains lose time.

    A stop's delay is the last one predicted for it.  Predictions without a train or an
    arrival are left out, and so are stops that a train visits at several scheduled
    times, because predictions don't tell the visits apart.
    """
    train = ["realtime_trip_id", "static_trip_id", "realtime_trip_start_date", "route_id"]
    timed = fact.where((F.col("realtime_trip_id") != "") & F.col("predicted_delay_seconds").isNotNull()
                       & (F.unix_micros("predicted_arrival_time") != 0))
    stops = timed.groupBy(*train, "stop_id").agg(
        F.min("scheduled_arrival_utc").alias("scheduled"), F.max("scheduled_arrival_utc").alias("_latest"),
        F.max(F.struct("ingested_at_utc", "predicted_delay_seconds"))["predicted_delay_seconds"].alias("delay"),
    ).where("scheduled = _latest")
    in_order = Window.partitionBy(*train).orderBy("scheduled", "stop_id")
    runs = stops.select("route_id", F.col("stop_id").alias("from_stop_id"), F.lead("stop_id").over(in_order).alias("to_stop_id"),
                        (F.lead("delay").over(in_order) - F.col("delay")).alias("gain"))
    # A train's last stop has no next one, and so no gain.
    return runs.where("gain is not null").groupBy("route_id", "from_stop_id", "to_stop_id").agg(
        F.count("*").alias("runs"), F.avg("gain").alias("mean_gain_seconds"))


def unmatched_trip_causes(matches: DataFrame, regular_matches: DataFrame, staged_updates: DataFrame, staged_trips: DataFrame,
                          dated_trips: DataFrame, lengths: list[int] | None = None) -> DataFrame:
    """What keeps each unmatched live trip from a scheduled one: calendar, route, timetable version or a shifted origin.

    Fitting IDs are found by joins on their suffixes, and the nearest origin by ordering
    live and scheduled origins together, so no live trip is compared with every
    scheduled one.  ``lengths`` are those of the live IDs (see ``live_id_lengths``).
    """
    trip = ["trip_id", "start_date", "route_id"]
    live = matches.where(F.col("match_status") != MATCHED).select(
        F.col("realtime_trip_id").alias("trip_id"), F.col("realtime_trip_start_date").alias("start_date"), "route_id")
    suffixes = lambda trips: trip_id_suffixes(trips, lengths).withColumnRenamed("suffix", "trip_id")

    undated = staged_trips.withColumn("service_date", F.lit(None).cast("date"))
    any_day = suffixes(undated).select("route_id", "trip_id").distinct().withColumn("_any_day", F.lit(True))
    routes = suffixes(dated_trips).groupBy(F.col("service_date").alias("start_date"), "trip_id").agg(
        F.min("route_id").alias("_low"), F.max("route_id").alias("_high"), F.max(F.col("route_id").isNull()).alias("_none"))
    regular = regular_matches.where(F.col("match_status") == MATCHED).select(
        F.col("realtime_trip_id").alias("trip_id"), F.col("realtime_trip_start_date").alias("start_date"), "route_id"
    ).distinct().withColumn("_regular", F.lit(True))

    # Live trips without a date or route match nothing here, but their updates count.
    same = lambda left, right: reduce(and_, (left[c].eqNullSafe(right[c]) for c in trip))
    counted = staged_updates.groupBy(*trip).agg(F.count("*").alias("update_rows"))
    found = live.join(counted, same(live, counted), "left").select(*[live[c] for c in trip], "update_rows")
    shifts = _nearest_origins(live, dated_trips)
    found = found.join(any_day, ["route_id", "trip_id"], "left").join(routes, ["start_date", "trip_id"], "left").join(
        regular, trip, "left").join(shifts, trip, "left")
    other = F.col("_none") | (F.col("_low") != F.col("route_id")) | (F.col("_high") != F.col("route_id"))
    flag = lambda condition, name: F.coalesce(condition, F.lit(False)).alias(name)
    return found.select(
        *trip, F.coalesce("update_rows", F.lit(0)).alias("update_rows"), flag(F.col("_any_day"), "service_inactive"),
        flag(other, "other_route"), flag(F.col("_regular"), "in_regular"), "nearest_origin_shift")


def _nearest_origins(live: DataFrame, dated_trips: DataFrame) -> DataFrame:
    """Per live trip, how far its origin lies from the nearest scheduled one of its date, route and pattern."""
    def parts(ids: Column) -> list[Column]:
        form = r"(?s)^([0-9]{6})_(.*)$"
        fits = F.regexp_like(ids, F.lit(form))
        return [F.when(fits, F.regexp_extract(ids, form, 1)).cast("long").alias("origin"), F.regexp_extract(ids, form, 2).alias("pattern")]

    behind = F.regexp_extract("trip_id", r"(?s)^[^_]*_(.*)$", 1)
    scheduled = dated_trips.select(F.lit(None).cast("string").alias("trip_id"), F.col("service_date").alias("start_date"), "route_id", *parts(behind))
    both = live.select("trip_id", "start_date", "route_id", *parts(F.col("trip_id"))).unionByName(scheduled.distinct()).where(
        "origin is not null and start_date is not null and route_id is not null")
    group = Window.partitionBy("start_date", "route_id", "pattern").orderBy("origin")
    timetable = F.when(F.col("trip_id").isNull(), F.col("origin"))
    before = F.max(timetable).over(group.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.min(timetable).over(group.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    return both.select("trip_id", "start_date", "route_id", F.least(F.col("origin") - before, after - F.col("origin")).alias(
        "nearest_origin_shift")).where("trip_id is not null")


def prediction_error_by_lead_time(staged_updates: DataFrame, step_minutes: int = 5) -> DataFrame:
    """How far predictions lie from the last one for the same train and stop, by route and time left until arrival.

    The feed never reports arrivals, so the newest capture's prediction stands in
    for it.  That capture itself is left out.  ``lead_minutes`` is rounded down to
    a multiple of ``step_minutes``; a positive error means predicted too late.
    """
    visit = ["trip_id", "start_date", "stop_id"]
    micros = F.unix_micros("arrival_time")
    timed = staged_updates.where(
        (F.col("trip_id") != "") & (F.col("stop_id") != "") & F.col("start_date").isNotNull() & (micros != 0)
    ).select(*visit, "route_id", F.unix_micros("ingested_at_utc").alias("captured"), micros.alias("arrival"))
    last = F.max(F.struct("captured", "arrival")).over(Window.partitionBy(*visit))
    earlier = timed.withColumn("last", last).where(F.col("captured") < F.col("last.captured"))
    step = step_minutes * 60_000_000
    lead = F.col("last.arrival") - F.col("captured")
    error = (F.col("arrival") - F.col("last.arrival")) / 1_000_000
    return earlier.select(
        "route_id", ((lead - F.pmod(lead, F.lit(step))) / 60_000_000).cast("bigint").alias("lead_minutes"), error.alias("error"),
    ).groupBy("route_id", "lead_minutes").agg(
        F.count("*").alias("prediction_count"), F.avg("error").alias("mean_error_seconds"),
        F.avg(F.abs("error")).alias("mean_absolute_error_seconds"),
    )


def unknown_stops(staged_updates: DataFrame, staged_stops: DataFrame, staged_stop_times: DataFrame) -> DataFrame:
    """Live stop IDs missing from the stops table or from the timetable's stop times."""
    live = staged_updates.groupBy("stop_id").agg(F.count(F.lit(1)).cast("bigint").alias("update_rows"))
    stops = staged_stops.select("stop_id").distinct().withColumn("in_stops", F.lit(True))
    timed = staged_stop_times.select("stop_id").distinct().withColumn("in_stop_times", F.lit(True))
    joined = live.join(stops, "stop_id", "left").join(timed, "stop_id", "left")
    flagged = joined.select(
        "stop_id",
        F.coalesce("in_stops", F.lit(False)).alias("in_stops"),
        F.coalesce("in_stop_times", F.lit(False)).alias("in_stop_times"),
        "update_rows",
    )
    return flagged.where(~F.col("in_stops") | ~F.col("in_stop_times"))


def stop_labels(stops_dimension: DataFrame) -> DataFrame:
    """Display labels ``name [id]`` and how many stops share each exact name."""
    pairs = stops_dimension.select("stop_id", "stop_name").distinct()
    per_name = pairs.groupBy(F.col("stop_name").alias("_name")).agg(
        F.count("stop_id").cast("bigint").alias("name_stop_count")
    )
    joined = pairs.join(per_name, F.col("stop_name").eqNullSafe(F.col("_name")), "left")
    return joined.select(
        "stop_id", "stop_name", "name_stop_count",
        F.concat(F.col("stop_name"), F.lit(" ["), F.col("stop_id"), F.lit("]")).alias("stop_label"),
    )


def start_time_drift(staged_updates: DataFrame) -> DataFrame:
    """Live trips whose reported start_time changes between captures."""
    values = staged_updates.select("trip_id", "start_date", "start_time").distinct()
    grouped = values.groupBy("trip_id", "start_date").agg(
        F.count("start_time").cast("bigint").alias("start_time_count"),
        F.min("start_time").alias("min_start_time"),
        F.max("start_time").alias("max_start_time"),
    )
    return grouped.where(F.col("start_time_count") > 1)


def repeated_feed_epochs(raw_updates: DataFrame) -> DataFrame:
    """Feed header times stored under more than one capture."""
    per_capture = raw_updates.groupBy("feed_generated_at_epoch", "ingested_at_utc").agg(
        F.count(F.lit(1)).alias("rows")
    )
    grouped = per_capture.groupBy("feed_generated_at_epoch").agg(
        F.count("ingested_at_utc").cast("bigint").alias("captures"),
        F.min("ingested_at_utc").alias("first_ingested_at_utc"),
        F.max("ingested_at_utc").alias("last_ingested_at_utc"),
        F.sum("rows").cast("bigint").alias("stored_rows"),
    )
    return grouped.where(F.col("captures") > 1)


def suffix_fanout_without_calendar(staged_updates: DataFrame, staged_trips: DataFrame) -> DataFrame:
    """Candidate counts of the suffix match on route alone, ignoring service dates.

    Shows why calendars are needed: without them a live trip meets the same
    timetable trip of every day type.  Candidates per (route, suffix) are
    counted once on the timetable side and joined to the distinct live pairs.
    """
    live = staged_updates.groupBy("trip_id", "route_id").agg(F.count(F.lit(1)).alias("update_rows"))
    suffixes = staged_trips.select(
        "route_id", F.explode(F.sequence(F.lit(0), F.length("trip_id"))).alias("n"), "trip_id"
    ).select("route_id", F.right(F.col("trip_id"), F.col("n")).alias("suffix"))
    candidates = suffixes.groupBy("route_id", "suffix").agg(F.count(F.lit(1)).alias("candidates"))
    joined = live.join(
        candidates,
        (live["route_id"] == candidates["route_id"]) & (live["trip_id"] == candidates["suffix"]),
        "left",
    ).select(F.coalesce("candidates", F.lit(0)).alias("candidates"), "update_rows")
    return _bucket_rows(joined, "candidates", {"update_rows": "update_rows"}).select(
        "match_bucket",
        F.col("items").cast("bigint").alias("live_trips"),
        F.col("update_rows").cast("bigint").alias("update_rows"),
    )
