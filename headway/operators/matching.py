"""Matching live trips to scheduled trips, and predictions to the schedule.

A live trip ID is the tail of the timetable's trip ID (the timetable adds a
schedule prefix), so a live trip matches the timetable trips that are active
on its service date, run on its route, and whose ID *ends with* the live ID.
The test is a plain suffix test: no separator is required, the comparison is
case-sensitive, and an empty live ID matches every candidate.  Several
candidates give several rows; nothing is ranked away, and the grain checks
report the fan-out.  Timetable trips are tied to their active dates before
the match, which is what keeps trips of other days out.

Scale: joining on (date, route) and testing the suffix as a residual would
compare every live trip with every scheduled trip of its route and day.  The
match is instead an equi-join on (date, route, suffix): each dated timetable
trip is expanded to all of its suffixes (one per length, the empty one
included), so a live ID meets exactly the timetable IDs it ends.  The
expansion multiplies the small timetable side by its ID length and never
touches the large prediction history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.clock import service_time_to_utc
from headway.functions.parsing import gtfs_date

MATCHED = "matched"
UNMATCHED = "unmatched"
SCHEDULED_IN_GROUP = 1024

COMPARISON_COLUMNS = (
    "realtime_trip_id", "static_trip_id", "realtime_trip_start_date", "stop_id", "route_id",
    "ingested_at_utc", "predicted_arrival_time", "scheduled_arrival_utc",
)


def _spread(df: DataFrame) -> DataFrame:
    """Deal a relation out evenly before work that multiplies its rows; adaptive execution picks the number of parts."""
    return df.hint("rebalance")


def _has_text_dates(updates: DataFrame) -> bool:
    return dict(updates.dtypes)["start_date"] == "string"


def realtime_trips(updates: DataFrame) -> DataFrame:
    """Distinct live trips (trip_id, start_date, route_id); the drifting start_time is ignored.

    Takes staged updates, or raw updates whose ``start_date`` is still text:
    then the history is first reduced to its distinct text keys and only those
    few values are parsed, instead of parsing a date on every stored row.
    Unparseable dates become NULL, so a second, small distinct merges them.
    """
    keys = updates.select("trip_id", "start_date", "route_id").distinct()
    if _has_text_dates(updates):
        keys = keys.select("trip_id", gtfs_date("start_date").alias("start_date"), "route_id").distinct()
    return keys


def active_static_trips(staged_trips: DataFrame, active_services: DataFrame) -> DataFrame:
    """Each timetable trip dated with every service date its service is active (repeats kept)."""
    services = active_services.select("service_date", "service_id")
    return staged_trips.select("trip_id", "route_id", "service_id").join(services, "service_id").select(
        "service_date", "trip_id", "route_id", "service_id"
    )


def live_id_lengths(live_trips: DataFrame) -> list[int]:
    """The distinct lengths of live trip IDs: a handful of small numbers, bounded by the longest ID."""
    return sorted(row[0] for row in live_trips.select(F.length("trip_id")).distinct().collect() if row[0] is not None)


def trip_id_suffixes(dated_trips: DataFrame, lengths: list[int] | None = None) -> DataFrame:
    """Suffixes of each dated timetable trip ID, the empty one included.

    With ``lengths`` only suffixes of those lengths are produced (a live ID
    can only equal a suffix of its own length); without, every length is.
    """
    if lengths is None:
        suffix_lengths = F.sequence(F.lit(0), F.length("trip_id"))
    else:
        candidates = F.array(*[F.lit(int(n)) for n in lengths]) if lengths else F.array().cast("array<int>")
        suffix_lengths = F.filter(candidates, lambda n: n <= F.length("trip_id"))
    expanded = dated_trips.select(
        "service_date", "route_id", "service_id",
        F.col("trip_id").alias("static_trip_id"),
        F.explode(suffix_lengths).alias("suffix_length"),
    )
    return expanded.select(
        "service_date", "route_id", "service_id", "static_trip_id",
        F.right(F.col("static_trip_id"), F.col("suffix_length")).alias("suffix"),
    )


def realtime_trip_matches(live_trips: DataFrame, dated_trips: DataFrame, lengths: list[int] | None = None) -> DataFrame:
    """Resolve each live trip to the timetable trips it matches; unmatched trips keep one row.

    ``lengths``, when given, must contain the length of every live trip ID
    (see ``live_id_lengths``); it only narrows the suffix expansion.
    """
    live = live_trips.select(
        F.col("trip_id").alias("realtime_trip_id"),
        F.col("start_date").alias("realtime_trip_start_date"),
        "route_id",
    )
    suffixes = trip_id_suffixes(_spread(dated_trips), lengths).select(
        F.col("service_date").alias("realtime_trip_start_date"),
        "route_id",
        F.col("suffix").alias("realtime_trip_id"),
        "static_trip_id",
        "service_id",
    )
    joined = live.join(suffixes, ["realtime_trip_start_date", "route_id", "realtime_trip_id"], "left")
    return joined.select(
        "realtime_trip_id", "static_trip_id", "realtime_trip_start_date", "route_id", "service_id",
        F.when(F.col("static_trip_id").isNotNull(), F.lit(MATCHED)).otherwise(F.lit(UNMATCHED)).alias("match_status"),
    )


def live_trips_of_updates(live_trips: DataFrame, updates: DataFrame) -> DataFrame:
    """Live trips whose (trip ID, service date) occurs in ``updates`` (raw or staged), under any route."""
    if _has_text_dates(updates):
        keys = updates.select("trip_id", F.col("start_date").alias("_date_key")).distinct()
        dated = live_trips.withColumn("_date_key", F.date_format("start_date", "yyyyMMdd"))
        return dated.join(keys, ["trip_id", "_date_key"], "left_semi").drop("_date_key")
    keys = updates.select("trip_id", "start_date").distinct()
    return live_trips.join(keys, ["trip_id", "start_date"], "left_semi")


def matched_schedule(matches: DataFrame, staged_stop_times: DataFrame, tz: str) -> DataFrame:
    """Scheduled arrival (UTC) of every stop of every matched live trip on its service date.

    Computed on the small side, once per (trip, date, stop), before the large
    join to the predictions.  A trip that visits a stop twice gives two rows.
    """
    matched = _spread(matches.where(F.col("match_status") == MATCHED).select(
        "realtime_trip_id", "static_trip_id", "realtime_trip_start_date", "route_id"
    ))
    stop_times = staged_stop_times.select(
        F.col("trip_id").alias("static_trip_id"), "stop_id", F.col("arrival_time").alias("scheduled_clock")
    )
    return matched.join(stop_times, "static_trip_id").select(
        "realtime_trip_id", "static_trip_id", "realtime_trip_start_date", "stop_id", "route_id",
        service_time_to_utc("realtime_trip_start_date", "scheduled_clock", tz).alias("scheduled_arrival_utc"),
    )


def stop_prediction_comparisons(matches: DataFrame, updates: DataFrame, staged_stop_times: DataFrame, tz: str,
                                schedule: DataFrame | None = None) -> DataFrame:
    """Each live stop prediction of a matched trip beside its scheduled arrival.

    The prediction joins the match on (trip_id, start_date) and the schedule
    on (static trip, stop_id); route and stop_sequence are not compared.  Both
    joins are inner, so the schedule is joined to the matches first and the
    large prediction history is joined once, on (trip, date, stop).  Repeats
    multiply: a capture stored twice, a trip under two routes, a stop visited
    twice and several candidate trips each add rows.

    ``updates`` may be staged, or raw with ``start_date`` still text and the
    arrival as epoch seconds.  With raw updates the join compares the date
    text with the matched date spelled ``yyyyMMdd``: a matched date is valid,
    and a valid date has exactly one eight-digit spelling, so this equals the
    comparison of parsed dates without parsing every stored row.

    ``schedule`` may be passed in already built (``matched_schedule``), for
    instance materialized so that its size is known.  Spark picks the join from
    the sizes in bytes.
    """
    if schedule is None:
        schedule = matched_schedule(matches, staged_stop_times, tz)
    predictions, schedule, keys = _with_common_keys(updates, schedule)
    return predictions.join(schedule, keys).select(*COMPARISON_COLUMNS)


def _with_common_keys(updates: DataFrame, schedule: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """Predictions and schedule with the columns on which they join, and the names of these."""
    text_dates = _has_text_dates(updates)
    date_key = "_date_key" if text_dates else "realtime_trip_start_date"
    if text_dates:
        schedule = schedule.withColumn(date_key, F.date_format("realtime_trip_start_date", "yyyyMMdd"))
    arrival = F.timestamp_seconds("arrival_time_epoch") if text_dates else F.col("arrival_time")
    predictions = updates.select(
        F.col("trip_id").alias("realtime_trip_id"), F.col("start_date").alias(date_key), "stop_id", "ingested_at_utc",
        arrival.alias("predicted_arrival_time"),
    )
    return predictions, schedule, ["realtime_trip_id", date_key, "stop_id"]


def comparison_groups(updates: DataFrame, schedule: DataFrame) -> DataFrame:
    """The comparisons before they are multiplied out: per trip, date, stop and day of capture, both sides as lists.

    An update without a trip ID meets every trip of its day at its stop, so its comparisons
    are many times its data.  These groups are no larger than predictions and schedule,
    however many rows ``comparisons_of_groups`` makes of them, and so are what to shuffle
    and sort, and to store.  Long schedules are cut into several groups, so that none is
    large.  ``due_second`` is the second from which a prediction's delay counts.
    """
    predictions, schedule, keys = _with_common_keys(updates, schedule)
    predicted = predictions.repartition(*keys).groupBy(*keys, F.to_date("ingested_at_utc").alias("ingest_date")).agg(
        F.sort_array(F.collect_list(F.struct("predicted_arrival_time", "ingested_at_utc"))).alias("predicted"),
    )
    scheduled = schedule.repartition(*keys).groupBy(*dict.fromkeys([*keys, "realtime_trip_start_date"])).agg(
        F.collect_list(F.struct("static_trip_id", "route_id", "scheduled_arrival_utc",
                                F.unix_seconds("scheduled_arrival_utc").alias("due_second"))).alias("scheduled"))
    starts = F.sequence(F.lit(1), F.size("scheduled"), F.lit(SCHEDULED_IN_GROUP))
    parts = F.transform(starts, lambda start: F.slice("scheduled", start, SCHEDULED_IN_GROUP))
    return predicted.join(scheduled, keys).select(
        "realtime_trip_id", "realtime_trip_start_date", "stop_id", "ingest_date", "predicted", F.explode(parts).alias("scheduled"))


def comparison_counts(updates: DataFrame, schedule: DataFrame) -> DataFrame:
    """How many comparisons each route has on each service date, as ``fact_rows``, without making them.

    Each trip, date and stop has as many as its predictions times its scheduled arrivals.
    """
    predictions, schedule, keys = _with_common_keys(updates, schedule)
    predicted = predictions.groupBy(*keys).agg(F.count("*").alias("_predictions"))
    scheduled = schedule.groupBy(*dict.fromkeys([*keys, "realtime_trip_start_date", "route_id"])).agg(F.count("*").alias("_arrivals"))
    return predicted.join(scheduled, keys).groupBy("route_id", "realtime_trip_start_date").agg(
        F.sum(F.col("_predictions") * F.col("_arrivals")).alias("fact_rows"))


def comparisons_of_groups(groups: DataFrame) -> DataFrame:
    """Every prediction of a group beside every scheduled arrival of it: the rows of ``stop_prediction_comparisons``."""
    trip = ["realtime_trip_id", "realtime_trip_start_date", "stop_id"]
    predictions = groups.select(*trip, "scheduled", F.inline("predicted"))
    return predictions.select(*trip, "predicted_arrival_time", "ingested_at_utc", F.inline("scheduled")).select(*COMPARISON_COLUMNS)
