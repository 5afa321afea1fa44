"""Expressions over word arrays that Spark evaluates row by row in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Runs of ASCII white space.
SPACE = r"[\x20\x09-\x0D]+"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body and its lambdas use it."""
    return F.transform(F.array(value), body)[0]


def text_of(name: str = "text") -> Column:
    """A text column with null as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def words_between(text: Column, separators: str) -> Column:
    """The non-empty parts of ``text`` between matches of ``separators``."""
    return F.array_remove(F.split(text, separators), "")


def positions(first: int, last: Column) -> Column:
    """``first .. last`` as an array, empty when ``last`` is smaller."""
    return F.when(last >= first, F.sequence(F.lit(first), last)).otherwise(F.array().cast("array<int>"))


def covered(starts: Column, width: Column | int) -> Column:
    """How many positions the spans of ``width`` from the sorted ``starts`` cover together."""
    width = F.lit(width) if isinstance(width, int) else width
    return F.aggregate(
        F.transform(starts, lambda start, i: F.least(width, F.coalesce(F.get(starts, i + 1) - start, width)).cast("long")),
        F.lit(0).cast("long"), lambda total, part: total + part)
