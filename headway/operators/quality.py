"""Data-quality checks.

A row-level check returns its offending rows, and an empty result passes.
The checks are ordinary aggregations and anti joins, so they scale with the
tables they check and never bring rows to the driver.

* ``count_nulls``  -- required columns;
* ``find_repeated_values``          -- columns declared unique;
* ``find_repeated_grain``           -- composite keys (NULLs group together);
* ``find_unaccepted_values``        -- values outside an accepted set;
* ``find_orphans``                  -- child keys without a parent row;
* ``schema_mismatches``             -- a table's columns and types against
  its declared contract, compared on the schema alone before publishing;
* ``freshness``                     -- age of the newest row against warn and
  error limits.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.functions.clock import instant

FINDING_SCHEMA = "relation string, column_name string, value string, row_count bigint"


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column with the number of NULLs in it (also when there are none), in one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, null_rows)")).select(
        "column_name", F.col("null_rows").cast("bigint")
    )


def find_repeated_grain(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Composite keys held by more than one row, with ``row_count``; NULLs group together."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def find_repeated_values(df: DataFrame, relation: str, column: str) -> DataFrame:
    """Non-NULL values of a column declared unique that occur in more than one row."""
    repeated = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )
    return repeated.select(
        F.lit(relation).alias("relation"), F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"), F.col("row_count").cast("bigint"),
    )


def find_unaccepted_values(df: DataFrame, relation: str, column: str, accepted: Iterable) -> DataFrame:
    """Non-NULL values outside ``accepted``, one row per value with its row count."""
    values = list(accepted)
    offending = (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return offending.select(
        F.lit(relation).alias("relation"), F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"), F.col("row_count").cast("bigint"),
    )


def key_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How many rows hold each non-NULL value of each text column: ``column_name``, ``value`` and ``row_count``, in one scan."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    return df.select(pairs.alias("key")).select("key.*").where("value is not null").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("row_count"))


def find_orphan_keys(counts: DataFrame, relation: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """``find_orphans`` over a child's ``key_counts``, so that a table with many relationships is read once."""
    values = counts.where(F.col("column_name") == column)
    orphans = values.join(parent.select(F.col(parent_column).alias("value")), "value", "left_anti")
    return orphans.select(F.lit(relation).alias("relation"), "column_name", "value", F.col("row_count").cast("bigint"))


def find_orphans(child: DataFrame, relation: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL child values with no exactly equal parent value, one row per value."""
    keys = parent.select(F.col(parent_column).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    counted = (
        child.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    orphans = counted.join(keys, counted[column] == keys["_parent_key"], "left_anti")
    return orphans.select(
        F.lit(relation).alias("relation"), F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"), F.col("row_count").cast("bigint"),
    )


def union_findings(spark: SparkSession, findings: Sequence[DataFrame]) -> DataFrame:
    """All findings as one relation (an empty one when there are no rules)."""
    if not findings:
        return spark.createDataFrame([], FINDING_SCHEMA)
    result = findings[0]
    for frame in findings[1:]:
        result = result.unionByName(frame)
    return result


@dataclass(frozen=True)
class Mismatch:
    column_name: str
    expected_type: str | None
    actual_type: str | None


def schema_mismatches(schema: T.StructType, contract: Sequence[tuple[str, str]]) -> list[Mismatch]:
    """Differences between a schema and a declared ``[(name, type)]`` contract.

    A column with the wrong type, a missing column and an unexpected column
    each give one mismatch; so does a column out of its declared position.
    This reads only the schema, so it runs before any data is computed.
    """
    actual = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    actual_types = dict(actual)
    expected_types = {name: T._parse_datatype_string(kind).simpleString() for name, kind in contract}
    found: list[Mismatch] = []
    for position, (name, _) in enumerate(contract):
        want = expected_types[name]
        have = actual_types.get(name)
        if have != want:
            found.append(Mismatch(name, want, have))
        elif position >= len(actual) or actual[position][0] != name:
            found.append(Mismatch(name, want, have))
    for name, have in actual:
        if name not in expected_types:
            found.append(Mismatch(name, None, have))
    return found


class ContractError(ValueError):
    """Raised when a table does not match its declared contract."""


def enforce_contract(df: DataFrame, name: str, contract: Sequence[tuple[str, str]]) -> DataFrame:
    """Return ``df`` unchanged if it matches its contract, else raise ``ContractError``."""
    mismatches = schema_mismatches(df.schema, contract)
    if mismatches:
        detail = ", ".join(f"{m.column_name}: expected {m.expected_type}, got {m.actual_type}" for m in mismatches)
        raise ContractError(f"{name} does not match its contract: {detail}")
    return df


FRESHNESS_SCHEMA = "max_ingested_at_utc timestamp, age_seconds bigint, status string"


def freshness(df: DataFrame, ts_column: str, now: datetime, warn_after_seconds: int = 900,
              error_after_seconds: int = 1800) -> DataFrame:
    """Age of the newest ``ts_column`` value at ``now`` with a pass / warn / error status.

    ``age_seconds`` drops the fraction; the status compares the exact age, so
    a table 15 minutes and 0.5 seconds old warns.
    """
    newest = df.agg(F.max(ts_column).alias("max_ingested_at_utc"))
    age_micros = F.unix_micros(instant(now)) - F.unix_micros("max_ingested_at_utc")
    status = (
        F.when(age_micros <= F.lit(warn_after_seconds * 1_000_000), F.lit("pass"))
        .when(age_micros <= F.lit(error_after_seconds * 1_000_000), F.lit("warn"))
        .when(age_micros.isNotNull(), F.lit("error"))
    )
    return newest.select(
        "max_ingested_at_utc",
        F.when(age_micros >= 0, F.floor(age_micros / F.lit(1_000_000)))
        .otherwise(F.ceil(age_micros / F.lit(1_000_000))).cast("bigint").alias("age_seconds"),
        status.alias("status"),
    )


class StaleSourceError(RuntimeError):
    """Raised when a freshness gate reports an error; the refresh must not run."""


def require_fresh(freshness_row: DataFrame) -> str:
    """Evaluate a one-row freshness result; raise on 'error', return the status otherwise."""
    row = freshness_row.first()
    status = row["status"] if row is not None else None
    if status is None or status == "error":
        raise StaleSourceError(f"source is stale: {row}")
    return status
