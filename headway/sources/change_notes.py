"""Notes beside a stored table that make replacing its partitions restartable.

Overwriting a partition deletes its old files before the new ones are in place.  So the
new contents are staged first, and a note beside the table names them until they are in
place.  Whoever changes the table next finds the note of a run that died and finishes
its work.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from headway.session import path_has_data


def dates_literal(dates: list[date | None]) -> Column:
    return F.array(*[F.lit(day).cast("date") for day in dates]).cast("array<date>")


def overwrite(rows: DataFrame, path: str) -> None:
    """Replace a small table whole, whatever the session's mode for partitions is."""
    rows.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def _write(spark: SparkSession, target: str, staged: str | None, emptied: list, unfinished: bool) -> None:
    overwrite(spark.range(1).select(F.lit(staged).cast("string").alias("staged"), dates_literal(emptied).alias("emptied"),
                                    F.lit(unfinished).alias("unfinished")), f"{target}_change_note")


def note_change(spark: SparkSession, target: str, staged: str, emptied: list = ()) -> None:
    """Write down that ``staged`` holds the new contents of some partitions and that ``emptied`` ones have none left."""
    _write(spark, target, staged, list(emptied), True)


def unfinished_changes(spark: SparkSession, target: str) -> list[Row]:
    """The note of a change of ``target`` that is not in place yet, if there is one."""
    path = f"{target}_change_note"
    return spark.read.parquet(path).where("unfinished").collect() if path_has_data(spark, path) else []


def forget_change(spark: SparkSession, target: str) -> None:
    """End the noted change, if there is one."""
    if unfinished_changes(spark, target):
        _write(spark, target, None, [], False)
