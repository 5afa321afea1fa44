"""Service-time and local-hour arithmetic.

GTFS writes stop times as a local wall clock counted from the service day's
midnight, and the clock passes 24:00 for trips that run after midnight:
``25:10:00`` on 2026-09-07 means 01:10 on 09-08.  The clock is added to the
local wall time first and the zone is resolved afterwards; adding elapsed
seconds to midnight instead would be an hour off on both daylight-saving
changeover dates.  A repeated local time resolves to its first occurrence and
a skipped one moves forward by the gap.

These expressions assume a UTC session zone (``headway.session.prepare``).
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from headway.functions.columns import ColumnLike, as_column


def instant(moment: datetime) -> Column:
    """A fixed instant as a timestamp; a moment without a zone is in UTC, wherever the program runs."""
    aware = moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit((aware - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)))


def clock_part(text: ColumnLike, position: int) -> Column:
    """The ``position``-th ``:``-separated field (from 1) as a whole number, else NULL."""
    return F.split_part(as_column(text), F.lit(":"), F.lit(position)).try_cast("int")


def clock_seconds(text: ColumnLike) -> Column:
    """Seconds after midnight that an ``H:MM:SS`` service time spells; NULL if any part is missing."""
    hours = clock_part(text, 1).cast("long")
    minutes = clock_part(text, 2).cast("long")
    seconds = clock_part(text, 3).cast("long")
    return hours * 3600 + minutes * 60 + seconds


def service_time_to_utc(service_date: ColumnLike, clock_text: ColumnLike, tz: str) -> Column:
    """UTC instant of a service time on a service date in zone ``tz``; NULL only beyond what a timestamp holds."""
    local_midnight = as_column(service_date).cast("timestamp_ntz")
    wall_clock = F.try_add(local_midnight, F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), clock_seconds(clock_text).cast("decimal(20,6)")
    ))
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), wall_clock).cast("timestamp")


def local_wall_clock(instant: ColumnLike, tz: str) -> Column:
    """The wall clock in ``tz`` at an instant, as a timestamp whose UTC fields read locally."""
    return F.from_utc_timestamp(as_column(instant), tz)


def local_date(instant: ColumnLike, tz: str) -> Column:
    return F.to_date(local_wall_clock(instant, tz))


def local_hour(instant: ColumnLike, tz: str) -> Column:
    return F.hour(local_wall_clock(instant, tz))


def local_hour_start(instant: ColumnLike, tz: str) -> Column:
    """The instant at which the local hour containing ``instant`` began.

    Unlike a (local date, hour number) pair, this keeps apart the two 01:00
    hours of an autumn clock change.  It is computed by subtracting the local
    minutes, seconds and fraction from the instant, so it is also right for
    zones whose offset is not a whole number of hours.
    """
    ts = as_column(instant)
    wall = local_wall_clock(ts, tz)
    into_hour = F.unix_micros(wall) - F.unix_micros(F.date_trunc("hour", wall))
    return F.timestamp_micros(F.unix_micros(ts) - into_hour)
