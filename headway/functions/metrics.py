"""The predicted-delay metric set.

For a group of delays (seconds, positive when late) and a tolerance:

* ``prediction_count`` -- the number of non-NULL delays;
* ``avg_predicted_delay_seconds`` -- their mean;
* ``median_predicted_delay_seconds`` -- their exact median (mean of the
  middle two for an even count);
* ``pct_predicted_late`` / ``pct_predicted_early`` / ``pct_roughly_on_time``
  -- the percentage above ``tolerance``, below ``-tolerance``, and within
  ``[-tolerance, tolerance]``.

All five values are decimals rounded once, half away from zero, to two
places, and NULL for a group without delays.  Means and percentages are
rounded from exact integer sums and counts with integer division, because a
decimal average keeps only a few places and would round twice (1/201 would
become 0.01 instead of 0.00).  The three percentages are rounded separately
and need not add up to 100.

Aggregation runs in two steps: ``delay_histogram_parts`` produces the sums,
counts and exact median of each group, and ``finish_delay_metrics`` turns them
into the published columns.

``delay_histogram_parts`` computes the exact median without a per-group
object aggregate: a hash aggregate first counts each (group, delay) pair,
combining rows map-side before the shuffle, so a hot group costs no more
than its number of distinct delays; a window over each group's histogram,
ordered by delay, then finds the middle value(s) from running counts.  All
other metrics come from the same histogram.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.columns import ColumnLike, as_column

METRIC_COLUMNS = (
    "prediction_count",
    "avg_predicted_delay_seconds",
    "median_predicted_delay_seconds",
    "pct_predicted_late",
    "pct_predicted_early",
    "pct_roughly_on_time",
)

#: The column that says how many predictions a row stands for, in tables that count equal delays.
WEIGHT = "predictions"


def weights(rows: DataFrame) -> list[str]:
    """The weight column of ``rows``, if there is one, to be selected along with others."""
    return [WEIGHT] if WEIGHT in rows.columns else []


def weight_of(rows: DataFrame) -> Column:
    """How many predictions each row stands for: one, unless the table counts them."""
    return F.col(WEIGHT) if WEIGHT in rows.columns else F.lit(1).cast("long")


def rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """SQL for ``round(scale * numerator / denominator, 2)``, half away from zero, exact.

    With ``q = scale * numerator``, the rounded hundredths are
    ``sign(q) * ((200 * |q| + n) div (2 * n))``.  The arithmetic runs on
    ``decimal(38,0)`` and integer division, never on doubles, so that no sum
    can overflow or lose digits; NULL when the count is 0.
    """
    q = f"(CAST({numerator} AS DECIMAL(38,0)) * {scale})"
    n = f"CAST({denominator} AS DECIMAL(38,0))"
    magnitude = f"((200 * abs({q}) + {n}) div (2 * {n}))"
    hundredths = f"(CASE WHEN {q} < 0 THEN -{magnitude} ELSE {magnitude} END)"
    return (
        f"CASE WHEN {denominator} > 0 THEN "
        f"CAST(CAST({hundredths} AS DECIMAL(36,0)) * 0.01BD AS DECIMAL(38,2)) END"
    )


def finish_delay_metrics(keys: Sequence[str]) -> list[Column]:
    """Final metric columns over a frame holding ``keys`` and the aggregate parts."""
    return [F.col(k) for k in keys] + [
        F.col("_n").cast("bigint").alias("prediction_count"),
        F.expr(rounded_ratio("_sum", "_n", 1)).cast("decimal(37,2)").alias("avg_predicted_delay_seconds"),
        F.col("_median").cast("decimal(22,2)").alias("median_predicted_delay_seconds"),
        F.expr(rounded_ratio("_late", "_n", 100)).cast("decimal(23,2)").alias("pct_predicted_late"),
        F.expr(rounded_ratio("_early", "_n", 100)).cast("decimal(23,2)").alias("pct_predicted_early"),
        F.expr(rounded_ratio("_on_time", "_n", 100)).cast("decimal(23,2)").alias("pct_roughly_on_time"),
    ]


def delay_histogram_parts(grouped_input: DataFrame, keys: Sequence[str], delay: ColumnLike,
                          tolerance: int) -> DataFrame:
    """The metric parts per group of ``keys``, computed from a (group, delay) histogram.

    Returns ``keys`` plus ``_n, _sum, _median, _late, _early, _on_time``; a group
    whose delays are all NULL keeps a row with count 0.  The input may hold single
    predictions or counts of equal ones (see ``weight_of``).
    """
    keys = list(keys)
    hist = grouped_input.groupBy(*keys, as_column(delay).alias("_d")).agg(F.sum(weight_of(grouped_input)).alias("_c"))
    counted = F.when(F.col("_d").isNotNull(), F.col("_c")).otherwise(F.lit(0))
    whole = Window.partitionBy(*keys)
    running = whole.orderBy(F.col("_d").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.select(
        *keys, "_d", "_c",
        F.sum(counted).over(whole).alias("_total"),
        F.sum(counted).over(running).alias("_upto"),
    ).withColumn("_from", F.col("_upto") - F.when(F.col("_d").isNotNull(), F.col("_c")).otherwise(F.lit(0)))
    # 1-based positions of the middle value(s): equal for an odd count, adjacent for an even one.
    lower_pos = F.expr("(_total + 1) div 2")
    upper_pos = F.expr("_total div 2 + 1")

    def holds(position: Column) -> Column:
        return F.col("_d").isNotNull() & (F.col("_from") < position) & (F.col("_upto") >= position)

    tol = F.lit(int(tolerance))
    d, c = F.col("_d"), F.col("_c")
    parts = ranked.groupBy(*keys).agg(
        F.sum(F.when(d.isNotNull(), c).otherwise(F.lit(0))).alias("_n"),
        F.sum(c.cast("decimal(20,0)") * d).alias("_sum"),
        F.max(F.when(holds(lower_pos), d)).alias("_lower"),
        F.max(F.when(holds(upper_pos), d)).alias("_upper"),
        F.sum(F.when(d > tol, c).otherwise(F.lit(0))).alias("_late"),
        F.sum(F.when(d < -tol, c).otherwise(F.lit(0))).alias("_early"),
        F.sum(F.when(d.between(-tol, tol), c).otherwise(F.lit(0))).alias("_on_time"),
    )
    median = (F.col("_lower").cast("decimal(20,0)") + F.col("_upper").cast("decimal(20,0)")) * F.lit(0.5).cast("decimal(2,1)")
    return parts.select(*keys, *[F.col(p) for p in ("_n", "_sum")], median.alias("_median"),
                        "_late", "_early", "_on_time")


def summarize_delays(grouped_input: DataFrame, keys: Sequence[str], delay: ColumnLike, tolerance: int) -> DataFrame:
    """Group ``grouped_input`` by ``keys`` and compute the metric set (the reusable metric macro)."""
    parts = delay_histogram_parts(grouped_input, keys, delay, tolerance)
    return parts.select(*finish_delay_metrics(keys))


def exact_mean_2dp(sum_col: str, count_col: str, precision: int = 37) -> Column:
    """Exact mean rounded half away from zero to two places, from a sum and a count column."""
    return F.expr(rounded_ratio(sum_col, count_col, 1)).cast(f"decimal({precision},2)")
