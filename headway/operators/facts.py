"""The stop-prediction fact.

One row per comparison of a live prediction with its scheduled arrival,
with ``predicted_delay_seconds = predicted - scheduled`` (positive when
late, NULL when either side is NULL).  Every snapshot counts; there is no
latest-prediction selection and no outlier filter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FACT_COLUMNS = (
    "realtime_trip_id", "static_trip_id", "realtime_trip_start_date", "stop_id", "route_id",
    "ingested_at_utc", "predicted_arrival_time", "scheduled_arrival_utc", "predicted_delay_seconds",
)
FACT_KEY = ("realtime_trip_id", "stop_id", "ingested_at_utc")
TRIP_STOP = ("realtime_trip_id", "realtime_trip_start_date", "stop_id")
DIGEST_PRIME = 2**61 - 1


def fct_stop_predictions(comparisons: DataFrame) -> DataFrame:
    """Comparisons plus the predicted delay in whole seconds."""
    delay = F.unix_seconds("predicted_arrival_time") - F.unix_seconds("scheduled_arrival_utc")
    return comparisons.select(*FACT_COLUMNS[:-1], delay.cast("bigint").alias("predicted_delay_seconds"))


def fact_of_groups(groups: DataFrame, *others: str) -> DataFrame:
    """The fact rows that ``groups`` (see ``matching.comparison_groups``) stand for, with the groups' columns ``others`` in front.

    Columns that the caller doesn't use are not read from the groups' lists either.
    """
    kept = [*others, *TRIP_STOP]
    predictions = groups.select(*kept, "scheduled", F.explode("predicted").alias("_prediction"))
    rows = predictions.select(*kept, "_prediction", F.explode("scheduled").alias("_arrival"))
    delay = F.unix_seconds("_prediction.predicted_arrival_time") - F.col("_arrival.due_second")
    return rows.select(*kept, "_prediction.*", "_arrival.static_trip_id", "_arrival.route_id", "_arrival.scheduled_arrival_utc",
                       delay.alias("predicted_delay_seconds")).select(*others, *FACT_COLUMNS)


def counts_of_groups(groups: DataFrame) -> DataFrame:
    """How many fact rows ``groups`` stand for by route and service date, as ``fact_rows``, without making them."""
    arrivals = groups.select("realtime_trip_start_date", F.size("predicted").alias("_predictions"), F.explode("scheduled.route_id").alias("route_id"))
    return arrivals.groupBy("route_id", "realtime_trip_start_date").agg(F.sum("_predictions").alias("fact_rows"))


def digest_of_groups() -> Column:
    """A number for each group that adds up, modulo ``DIGEST_PRIME``, to the same sum for the same fact rows, however they are grouped.

    A group's rows are all pairs of its two lists, so the sum over the rows is the product
    of the sums over the lists, and no row has to be made for it.
    """
    def total(column: str, names: list[str]) -> Column:
        def add(sum_: Column, item: Column) -> Column:
            # NULLs are hashed as marks of their own, because hashing skips them.
            marks = F.concat(*[item[name].isNull().cast("string") for name in names])
            return (sum_ + F.pmod(F.xxhash64(*[item[name] for name in names], marks), F.lit(DIGEST_PRIME))) % DIGEST_PRIME

        return F.aggregate(column, F.lit(0).cast("long"), add).cast("decimal(19,0)")

    rows = total("predicted", ["predicted_arrival_time", "ingested_at_utc"]) * total(
        "scheduled", ["static_trip_id", "route_id", "scheduled_arrival_utc", "due_second"])
    return (rows % F.lit(DIGEST_PRIME).cast("decimal(19,0)")).cast("decimal(19,0)")


def groups_of_fact(fact: DataFrame) -> DataFrame:
    """Fact rows as groups of one prediction and one scheduled arrival each."""
    due = F.unix_seconds("predicted_arrival_time") - F.col("predicted_delay_seconds")
    return fact.select(
        *TRIP_STOP, F.to_date("ingested_at_utc").alias("ingest_date"),
        F.array(F.struct("predicted_arrival_time", "ingested_at_utc")).alias("predicted"),
        F.array(F.struct("static_trip_id", "route_id", "scheduled_arrival_utc", due.alias("due_second"))).alias("scheduled"))


def keep_predictions(groups: DataFrame, test: Callable[[Column], Column]) -> DataFrame:
    """The groups with only those predictions that pass ``test``; groups left without any go."""
    return groups.withColumn("predicted", F.filter("predicted", test)).where(F.size("predicted") > 0)
