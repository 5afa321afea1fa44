"""Text-to-value casts used when staging raw GTFS text.

Every cast yields NULL instead of failing, so one bad field never stops a
load; the quality checks then count what did not parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from headway.functions.columns import as_column, ColumnLike


def whole_number(value: ColumnLike) -> Column:
    """The whole number the text spells, surrounding blanks ignored, else NULL.

    ``' 5'`` is 5; ``''``, ``'11.5'`` and ``'n/a'`` are NULL.
    """
    return as_column(value).try_cast("int")


def coordinate(value: ColumnLike) -> Column:
    """Latitude or longitude text as ``decimal(9,6)``.

    Rounded half away from zero to six places; NULL when empty, not a number
    or out of range.
    """
    return as_column(value).try_cast("decimal(9,6)")


def gtfs_date(value: ColumnLike) -> Column:
    """A GTFS ``yyyyMMdd`` date, or NULL unless it is exactly eight digits naming a real day."""
    text = as_column(value)
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def iso_instant(value: ColumnLike) -> Column:
    """ISO-8601 text with an offset (the load stamp) as an instant."""
    return as_column(value).try_cast("timestamp")


def epoch_instant(value: ColumnLike) -> Column:
    """Whole epoch seconds as a UTC instant; NULL stays NULL and 0 is 1970-01-01."""
    return F.timestamp_seconds(as_column(value))
