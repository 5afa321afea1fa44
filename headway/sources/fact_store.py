"""The stored stop-prediction fact: full rebuilds, lookback batches, keyed merges and corrections.

The fact is stored as Parquet partitioned by ``ingest_date``, the UTC date of
``ingested_at_utc``, and not multiplied out: each stored row is a group of
predictions with the scheduled arrivals that all of them are compared to (see
``matching.comparison_groups``).  An update without a trip ID meets every trip of its
day, so the fact's rows can grow with the square of its sources; the groups don't.
``read_fact`` gives the rows.  A merge or a correction rewrites only the dates it
touches and carries over their other rows.  Without a table format there is no
transaction, so a change first stages the whole new contents of those dates,
notes beside the fact that they are complete, and only then puts them in place.
If it dies before the note, the fact is as it was; if it dies after it, the next
change puts the staged dates in place first.  A single writer is assumed, and
reruns are idempotent.

Beside the fact lies a table of its delay counts by ingestion date, from which
marts are built.  Every change first lists the dates it touches, and
``current_counts`` counts only these anew, so rows that a change took away leave
the counts too.  Readers that must not write beside the fact keep counts of their
own with ``counts_of_files``, which tells changed dates by their files.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections import defaultdict
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.functions.clock import instant
from headway.operators import marts
from headway.operators.facts import FACT_KEY, fact_of_groups, groups_of_fact, keep_predictions
from headway.session import discard, folder_names, path_has_data, scratch_folder
from headway.sources.change_notes import dates_literal, forget_change, note_change, overwrite, unfinished_changes

PARTITION = "ingest_date"
LOOKBACK = timedelta(hours=1)

FACT_SCHEMA = T.StructType([
    T.StructField("realtime_trip_id", T.StringType()),
    T.StructField("static_trip_id", T.StringType()),
    T.StructField("realtime_trip_start_date", T.DateType()),
    T.StructField("stop_id", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("ingested_at_utc", T.TimestampType()),
    T.StructField("predicted_arrival_time", T.TimestampType()),
    T.StructField("scheduled_arrival_utc", T.TimestampType()),
    T.StructField("predicted_delay_seconds", T.LongType()),
    T.StructField(PARTITION, T.DateType()),
])

#: The columns of the stored groups.
GROUP_SCHEMA = T.StructType([
    *[FACT_SCHEMA[name] for name in ("realtime_trip_id", "realtime_trip_start_date", "stop_id")],
    T.StructField("predicted", T.ArrayType(T.StructType([FACT_SCHEMA[name] for name in ("predicted_arrival_time", "ingested_at_utc")]))),
    T.StructField("scheduled", T.ArrayType(T.StructType([
        *[FACT_SCHEMA[name] for name in ("static_trip_id", "route_id", "scheduled_arrival_utc")], T.StructField("due_second", T.LongType())]))),
    FACT_SCHEMA[PARTITION],
])

COUNT_SCHEMA = (f"stop_id string, route_id string, predicted_arrival_time timestamp, predicted_delay_seconds bigint, "
                f"{marts.WEIGHT} bigint, {PARTITION} date")


def with_partition(fact: DataFrame) -> DataFrame:
    """The fact, given as rows or as groups, in the columns in which it is stored."""
    groups = fact if "scheduled" in fact.columns else groups_of_fact(fact)
    return groups.select(*GROUP_SCHEMA.names)


def read_groups(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact as it is stored."""
    return spark.read.schema(GROUP_SCHEMA).parquet(path)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact's rows in their published column order."""
    return fact_of_groups(read_groups(spark, path))


def fact_exists(spark: SparkSession, path: str) -> bool:
    return path_has_data(spark, path)


def clustered(groups: DataFrame) -> DataFrame:
    """Gather each ingestion date in as many tasks as its bytes need, sorted by first arrival within each.

    Adaptive execution splits a busy date and joins quiet ones, so neither tasks nor
    files grow with the busiest date.  The order mixes groups with long and short schedules.
    """
    return groups.hint("rebalance", PARTITION).sortWithinPartitions(PARTITION, F.col("predicted")[0]["predicted_arrival_time"])


def write_full_fact(fact: DataFrame, path: str) -> None:
    """Replace the stored fact whole (all partitions) by ``fact``, given as rows or as groups."""
    spark = fact.sparkSession
    _note_uncounted(spark, path, [], everything=True)
    (clustered(with_partition(fact)).write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(PARTITION)
        .parquet(path))
    forget_change(spark, path)


def _note_uncounted(spark: SparkSession, target: str, dates: list, everything: bool = False) -> None:
    """List dates whose delay counts no longer hold; without dates, ``everything`` says that of all."""
    (spark.range(1, numPartitions=1).select(F.explode(dates_literal(dates or [None])).alias(PARTITION), F.lit(everything).alias("everything"))
        .write.mode("append").parquet(f"{target}_uncounted"))


def current_counts(spark: SparkSession, target: str, tz: str, route_scope: DataFrame | None = None) -> DataFrame:
    """The delay counts of the stored fact, after counting the dates anew that have changed since the last call.

    They have the columns of ``marts.delay_counts`` and add up over ingestion dates.  With
    ``route_scope`` only its routes are counted; another scope than last time counts all
    dates anew.
    """
    complete_change(spark, target)
    counts, noted, counted_scope = f"{target}_delay_counts", f"{target}_uncounted", f"{target}_counted_routes"
    # Without a scope, one NULL stands for all routes.
    scope = (route_scope.select("route_id").dropna().distinct() if route_scope is not None
             else spark.range(1).select(F.lit(None).cast("string").alias("route_id")))
    if not path_has_data(spark, counted_scope) or not _same_rows(scope, spark.read.schema("route_id string").parquet(counted_scope)):
        _note_uncounted(spark, target, [], everything=True)
        overwrite(scope, counted_scope)
    notes = spark.read.parquet(noted).distinct().collect() if path_has_data(spark, noted) else []
    if notes or not path_has_data(spark, counts):
        known = path_has_data(spark, counts) and not any(note.everything for note in notes)
        _count_dates(spark, target, counts, [note[PARTITION] for note in notes] if known else None, tz, route_scope)
        if notes:
            overwrite(spark.range(0).select(F.lit(None).cast("date").alias(PARTITION), F.lit(False).alias("everything")), noted)
    return _read_counts(spark, counts)


def _same_rows(some: DataFrame, others: DataFrame) -> bool:
    return some.exceptAll(others).union(others.exceptAll(some)).isEmpty()


def _count_dates(spark: SparkSession, target: str, counts: str, dates: list | None, tz: str, route_scope: DataFrame | None) -> None:
    """Count the delays of the given ingestion dates anew; without dates, those of the whole stored fact."""
    groups = read_groups(spark, target) if dates is None else _of_dates(spark, target, dates)
    rows = fact_of_groups(groups).withColumn(PARTITION, F.to_date("ingested_at_utc"))
    if route_scope is not None:
        rows = marts.scope_routes(rows, route_scope)
    # A date without rows keeps one that stands for no prediction, so that its old counts are overwritten.
    none_left = spark.range(1).select(F.explode(dates_literal(dates or [])).alias(PARTITION), F.lit(0).cast("long").alias(marts.WEIGHT))
    (marts.delay_counts(rows, tz, by=[PARTITION]).unionByName(none_left, allowMissingColumns=True)
        .hint("rebalance", PARTITION)
        .write.mode("overwrite").option("partitionOverwriteMode", "static" if dates is None else "dynamic")
        .partitionBy(PARTITION).parquet(counts))


def _read_counts(spark: SparkSession, counts: str) -> DataFrame:
    return spark.read.schema(COUNT_SCHEMA).parquet(counts).where(F.col(marts.WEIGHT) > 0).drop(PARTITION)


def counts_of_files(spark: SparkSession, fact_path: str, counts: str, tz: str, route_scope: DataFrame) -> DataFrame:
    """The delay counts of the in-scope routes in the fact as its files are now, kept in the folder ``counts``.

    Only ingestion dates whose files have changed since the last call are read.  Files are
    listed before they are read, so rows that arrive in between are counted now and, as
    their date has new files, again by the next call, which replaces these counts.
    """
    days = defaultdict(list)
    for file in read_groups(spark, fact_path).inputFiles():
        if day := re.search(f"/{PARTITION}=([^/]+)/([^/]+)$", file):
            days[day[1]].append(day[2])
    now = {day: hashlib.sha256("/".join(sorted(names)).encode()).hexdigest() for day, names in days.items()}
    noted = f"{counts}_files"
    known = dict(spark.read.parquet(noted).collect()) if path_has_data(spark, noted) and path_has_data(spark, counts) else {}
    changed = [day for day in now.keys() | known.keys() if now.get(day) != known.get(day)]
    if changed:
        dates = [date.fromisoformat(day) if day[0].isdigit() else None for day in changed]
        _count_dates(spark, fact_path, counts, dates if known else None, tz, route_scope)
        overwrite(spark.createDataFrame(sorted(now.items()), "day string, files string"), noted)
    return _read_counts(spark, counts)


def complete_change(spark: SparkSession, target: str) -> None:
    """Put the staged dates of a change that stopped half-way in place; nothing happens if there is none."""
    for note in unfinished_changes(spark, target):
        _swap_in(read_groups(spark, note.staged), target)
        for day in note.emptied:
            _empty(spark, target, day)
        forget_change(spark, target)


def _newest_micros(spark: SparkSession, path: str) -> int | None:
    """The newest stored ingestion instant; reads one column of the last stored date that has rows."""
    days = [name.partition("=")[2] for name in folder_names(spark, path) if name.startswith(f"{PARTITION}=2")]
    if not days:
        return None
    stored = read_groups(spark, path)
    for day in sorted(days, reverse=True):
        last = F.col(PARTITION) == F.lit(date.fromisoformat(day))
        newest = stored.where(last).agg(F.unix_micros(F.max(F.array_max("predicted.ingested_at_utc")))).first()[0]
        if newest is not None:
            return newest
    return None


def lookback_cutoff(spark: SparkSession, fact_path: str, lookback: timedelta = LOOKBACK) -> datetime | None:
    """Newest stored ingestion instant minus ``lookback``; None for a missing or empty target.

    The cutoff comes from the target, never from the clock.  A change that stopped
    half-way is completed first.
    """
    complete_change(spark, fact_path)
    newest = _newest_micros(spark, fact_path)
    return None if newest is None else datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=newest) - lookback


def after_cutoff(df: DataFrame, cutoff: datetime | None, column: str = "ingested_at_utc") -> DataFrame:
    """Rows ingested strictly after the cutoff (every row when there is none)."""
    return df if cutoff is None else df.where(F.col(column) > instant(cutoff))


def incremental_lookback(spark: SparkSession, source: DataFrame, fact_path: str,
                         lookback: timedelta = LOOKBACK) -> DataFrame:
    """Rows of ``source`` ingested strictly after the stored fact's newest row minus ``lookback``."""
    return after_cutoff(source, lookback_cutoff(spark, fact_path, lookback))


@dataclass
class MergeOutcome:
    touched_dates: list
    rejected_rows: int


def merge_fact(spark: SparkSession, target: str, batch: DataFrame, rejects: str, work_dir: str) -> MergeOutcome:
    """Upsert ``batch``, given as rows or as groups, into the stored fact by key, never deleting a target row.

    Batch keys that occur more than once are rejected: written to ``rejects``, stored
    like the fact, and not merged.  Every other batch row replaces all target rows with
    its key, or is inserted.  Only the ingestion dates the accepted rows touch are rewritten.
    """
    complete_change(spark, target)
    with scratch_folder(spark, work_dir) as scratch:
        with_partition(batch).write.parquet(f"{scratch}/batch")
        staged = read_groups(spark, f"{scratch}/batch")

        # A prediction has as many rows as scheduled arrivals, so keys are counted without making the rows.
        predictions = staged.select("realtime_trip_id", "stop_id", PARTITION, F.size("scheduled").alias("_n"),
                                    F.explode("predicted.ingested_at_utc").alias("ingested_at_utc"))
        repeated = _captures(predictions.groupBy(*FACT_KEY, PARTITION).agg(F.sum("_n").alias("_n")).where("_n > 1"))
        _marked(staged, repeated).write.parquet(f"{scratch}/judged")
        judged = spark.read.schema(T.StructType([*GROUP_SCHEMA.fields, repeated.schema["_captures"]])).parquet(f"{scratch}/judged")
        rejected, accepted = _in_captures(judged), _outside_captures(judged)
        rejected_count = rejected.agg(F.sum(F.size("predicted").cast("long") * F.size("scheduled"))).first()[0] or 0
        if rejected_count:
            (rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy(PARTITION).parquet(rejects))

        touched = _dates(accepted)
        if touched:
            merged = accepted
            if fact_exists(spark, target):
                replaced = _captures(accepted.select("realtime_trip_id", "stop_id", PARTITION, F.explode("predicted.ingested_at_utc").alias("ingested_at_utc")))
                merged = _outside_captures(_marked(_of_dates(spark, target, touched), replaced)).unionByName(accepted)
            _replace_dates(spark, target, merged, touched, work_dir)
    return MergeOutcome(touched, rejected_count)


def _captures(keys: DataFrame) -> DataFrame:
    """Fact keys with the captures of each trip, stop and day in one list."""
    return keys.groupBy("realtime_trip_id", "stop_id", PARTITION).agg(F.collect_set("ingested_at_utc").alias("_captures"))


def _marked(groups: DataFrame, captures: DataFrame) -> DataFrame:
    """The groups with the captures listed for their trip, stop and day."""
    return groups.join(captures, ["realtime_trip_id", "stop_id", PARTITION], "left").select(*GROUP_SCHEMA.names, "_captures")


def _in_captures(marked: DataFrame) -> DataFrame:
    listed = keep_predictions(marked.where("_captures is not null"), lambda p: F.array_contains("_captures", p["ingested_at_utc"]))
    return listed.select(*GROUP_SCHEMA.names)


def _outside_captures(marked: DataFrame) -> DataFrame:
    listed = lambda p: F.coalesce(F.array_contains("_captures", p["ingested_at_utc"]), F.lit(False))
    return keep_predictions(marked, lambda p: ~listed(p)).select(*GROUP_SCHEMA.names)


def replace_rows(spark: SparkSession, target: str, outdated: DataFrame, fresh: DataFrame, work_dir: str) -> list:
    """Replace all stored rows that ``outdated`` names by the rows of ``fresh``; returns the rewritten dates.

    ``outdated`` holds live trip IDs, service dates, stops or a mix of these columns; a stored row is outdated if it equals one of them in all of these columns.
    Rows may be outdated without a fresh row, and repeated fresh rows stay repeated.
    """
    complete_change(spark, target)
    columns = outdated.columns
    with scratch_folder(spark, work_dir) as scratch:
        with_partition(fresh).write.parquet(f"{scratch}/fresh")
        outdated.distinct().write.parquet(f"{scratch}/outdated")
        fresh, outdated = read_groups(spark, f"{scratch}/fresh"), spark.read.parquet(f"{scratch}/outdated")
        stored = read_groups(spark, target)
        touched = _dates(stored.join(outdated, columns, "left_semi").select(PARTITION).union(fresh.select(PARTITION)))
        if touched:
            kept = _of_dates(spark, target, touched).join(outdated, columns, "left_anti")
            _replace_dates(spark, target, kept.unionByName(fresh), touched, work_dir)
    return touched


def _dates(rows: DataFrame) -> list:
    """The ingestion dates of ``rows``: one value for each day of the history at most."""
    return [row[0] for row in rows.select(PARTITION).distinct().collect()]


def _of_dates(spark: SparkSession, target: str, dates: list) -> DataFrame:
    """The stored rows of the given ingestion dates."""
    known = [day for day in dates if day is not None]
    return read_groups(spark, target).where(
        F.col(PARTITION).isin(known) | (F.col(PARTITION).isNull() & F.lit(None in dates)))


def _replace_dates(spark: SparkSession, target: str, rows: DataFrame, dates: list, work_dir: str) -> None:
    """Make ``rows`` the whole contents of the given dates of the stored fact."""
    staged = f"{work_dir}/dates-{uuid.uuid4().hex}"
    rows.write.parquet(staged)
    held = _dates(read_groups(spark, staged))
    _note_uncounted(spark, target, dates)
    note_change(spark, target, staged, [day for day in dates if day not in held])
    complete_change(spark, target)
    discard(spark, staged)


def _empty(spark: SparkSession, target: str, day: date | None) -> None:
    """Leave a date of the stored fact without rows, which overwriting it with no rows would not do."""
    folder = f"{target}/{PARTITION}={day or '__HIVE_DEFAULT_PARTITION__'}"
    columns = T.StructType([field for field in GROUP_SCHEMA.fields if field.name != PARTITION])
    (spark.createDataFrame([], columns).coalesce(1)
        .write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder))


def _swap_in(merged: DataFrame, target: str) -> None:
    """Replace the partitions that ``merged`` holds."""
    (clustered(merged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(target))
