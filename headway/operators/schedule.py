"""Service calendar: which services run on each service date seen live.

Only dates that occur in the realtime feed are expanded, so the work is
proportional to the observed history rather than to the calendars' validity
ranges.  A service runs on a date when its weekly rule covers the date and
flags its weekday, or when an exception of type 1 adds it; an exception of
type 2 removes it, and a removal beats both.  A service may exist solely as
additions, with no weekly rule at all.

The date-in-range test is a range join.  Written directly it would become a
nested-loop join; instead the weekly rules are unpivoted to one row per
service and running weekday, which gives an equi-join on the weekday with the
range as a residual filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.operators.staging import WEEKDAY_COLUMNS

WEEKDAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def realtime_dates(staged_updates: DataFrame) -> DataFrame:
    """Distinct non-NULL service dates of the live feed with their three-letter weekday name.

    Also accepts the distinct live trips (which carry ``start_date``): the
    dates are then read from that much smaller, already aggregated relation.
    """
    return (
        staged_updates.select(F.col("start_date").alias("service_date"))
        .where(F.col("service_date").isNotNull())
        .distinct()
        .select("service_date", F.dayname("service_date").alias("weekday_name"))
    )


def weekly_rules(staged_calendar: DataFrame) -> DataFrame:
    """One row per service and weekday its rule runs on: service_id, weekday_name, start_date, end_date."""
    pairs = ", ".join(f"'{name}', {column}" for name, column in zip(WEEKDAY_NAMES, WEEKDAY_COLUMNS))
    return (
        staged_calendar.select(
            "service_id", "start_date", "end_date",
            F.expr(f"stack({len(WEEKDAY_NAMES)}, {pairs}) AS (weekday_name, runs)"),
        )
        .where(F.col("runs") == 1)
        .drop("runs")
    )


def weekly_services_by_date(dates: DataFrame, staged_calendar: DataFrame) -> DataFrame:
    """Services whose weekly rule runs on each date (both range ends inclusive; NULL ends never match)."""
    rules = weekly_rules(staged_calendar)
    joined = dates.join(rules, "weekday_name").where(
        F.col("service_date").between(F.col("start_date"), F.col("end_date"))
    )
    return joined.select("service_date", "weekday_name", "service_id").distinct()


def exceptions_on_dates(dates: DataFrame, staged_calendar_dates: DataFrame, exception_type: int) -> DataFrame:
    """Distinct (service_date, weekday_name, service_id) with an exception of the given type on that date."""
    exceptions = staged_calendar_dates.where(F.col("exception_type") == exception_type).select(
        F.col("date").alias("service_date"), "service_id"
    )
    return dates.join(exceptions, "service_date").select("service_date", "weekday_name", "service_id").distinct()


def added_services_by_date(dates: DataFrame, staged_calendar_dates: DataFrame) -> DataFrame:
    """Services added by a type-1 exception on each date, with or without a weekly rule."""
    return exceptions_on_dates(dates, staged_calendar_dates, 1)


def removed_services_by_date(dates: DataFrame, staged_calendar_dates: DataFrame) -> DataFrame:
    """Services removed by a type-2 exception on each date."""
    return exceptions_on_dates(dates, staged_calendar_dates, 2)


def service_day_flags(dates: DataFrame, staged_calendar: DataFrame, staged_calendar_dates: DataFrame) -> DataFrame:
    """Per observed date and service mentioned that day: whether its weekly rule runs, and
    whether an exception adds or removes it -- one union and one aggregation."""
    weekly = weekly_services_by_date(dates, staged_calendar).select(
        "service_date", "weekday_name", "service_id",
        F.lit(True).alias("weekly"), F.lit(False).alias("added"), F.lit(False).alias("removed"),
    )
    exceptions = staged_calendar_dates.where(F.col("exception_type").isin(1, 2)).select(
        F.col("date").alias("service_date"), "service_id", "exception_type"
    )
    excepted = dates.join(exceptions, "service_date").select(
        "service_date", "weekday_name", "service_id", F.lit(False).alias("weekly"),
        (F.col("exception_type") == 1).alias("added"), (F.col("exception_type") == 2).alias("removed"),
    )
    return weekly.unionByName(excepted).groupBy("service_date", "weekday_name", "service_id").agg(
        F.max("weekly").alias("weekly"), F.max("added").alias("added"), F.max("removed").alias("removed")
    )


def cancelled_services_by_date(dates: DataFrame, staged_calendar: DataFrame, staged_calendar_dates: DataFrame) -> DataFrame:
    """Services that would run on a date (weekly or added) but are removed by an exception.

    ``removed_weekly`` tells whether the weekly rule ran that day (false when
    the service was only added).
    """
    flags = service_day_flags(dates, staged_calendar, staged_calendar_dates)
    return flags.where((F.col("weekly") | F.col("added")) & F.col("removed")).select(
        "service_date", "weekday_name", "service_id", F.col("weekly").alias("removed_weekly")
    )


def active_services_by_date(dates: DataFrame, staged_calendar: DataFrame, staged_calendar_dates: DataFrame) -> DataFrame:
    """(weekly services union added services) minus removed services, per observed date."""
    flags = service_day_flags(dates, staged_calendar, staged_calendar_dates)
    return flags.where((F.col("weekly") | F.col("added")) & ~F.col("removed")).select(
        "service_date", "weekday_name", "service_id"
    )
