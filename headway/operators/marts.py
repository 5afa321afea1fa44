"""Hourly delay marts and the dashboard's rankings, trends and slices.

The marts read the stop-prediction fact restricted to the dashboard's route
scope.  Every fact row counts (a trip seen in ten snapshots weighs ten
times).  Medians do not roll up from finer marts, so each mart comes from the
fact, or from ``delay_counts``: the fact with equal delays of a stop, route and
hour counted together.  These counts take the fact's place in every function
here, add up over parts of the history, and are read in one go for many marts.

Two hour keys are used on purpose.  The route mart groups by the instant at
which the New York hour of the predicted arrival began, so the two 01:00
hours of an autumn clock change stay apart; the stop marts group by local
date and hour number, so those two hours merge.
"""

from __future__ import annotations

from datetime import date
from typing import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway import DEFAULT_TOLERANCE_SECONDS, DEFAULT_TZ
from headway.functions.clock import local_date, local_hour, local_hour_start
from headway.functions.metrics import (METRIC_COLUMNS, WEIGHT, delay_histogram_parts, exact_mean_2dp, finish_delay_metrics,
                                       weight_of, weights)

ROUTE_MART = "route_delay_summary"
STOP_ROUTE_MART = "stop_route_delay_summary"
STOP_MART = "stop_delay_summary"


def scope_routes(fact: DataFrame, route_scope: DataFrame) -> DataFrame:
    """Fact rows whose route is in the dashboard scope (a semi join, so scope repeats add nothing)."""
    return fact.join(route_scope.select("route_id"), "route_id", "left_semi")


def delay_counts(fact: DataFrame, tz: str = DEFAULT_TZ, by: Iterable[str] = ()) -> DataFrame:
    """How many predictions each stop, route, local hour and delay has, further split by the columns ``by``.

    ``predicted_arrival_time`` is the instant at which the local hour began.
    """
    hour = local_hour_start("predicted_arrival_time", tz).alias("predicted_arrival_time")
    return fact.groupBy(*by, "stop_id", "route_id", hour, "predicted_delay_seconds").agg(F.sum(weight_of(fact)).alias(WEIGHT))


def route_delay_summary(fact: DataFrame, route_scope: DataFrame, tz: str = DEFAULT_TZ,
                        tolerance: int = DEFAULT_TOLERANCE_SECONDS) -> DataFrame:
    """Delay metrics per in-scope route and local hour of the predicted arrival."""
    scoped = scope_routes(fact, route_scope).select(
        "route_id",
        local_hour_start("predicted_arrival_time", tz).alias("predicted_arrival_hour_ts_ny"),
        "predicted_delay_seconds", *weights(fact),
    )
    parts = delay_histogram_parts(scoped, ["route_id", "predicted_arrival_hour_ts_ny"], "predicted_delay_seconds",
                                  tolerance)
    with_local = parts.select(
        "*",
        local_date("predicted_arrival_hour_ts_ny", tz).alias("predicted_arrival_date_ny"),
        local_hour("predicted_arrival_hour_ts_ny", tz).alias("predicted_arrival_hour_ny"),
    )
    return with_local.select(*finish_delay_metrics(
        ["route_id", "predicted_arrival_date_ny", "predicted_arrival_hour_ny", "predicted_arrival_hour_ts_ny"]
    ))


def _local_date_hour_summary(fact: DataFrame, route_scope: DataFrame, keys: list[str], tz: str, tolerance: int) -> DataFrame:
    scoped = scope_routes(fact, route_scope).select(
        *keys,
        local_date("predicted_arrival_time", tz).alias("predicted_arrival_date_ny"),
        local_hour("predicted_arrival_time", tz).alias("predicted_arrival_hour_ny"),
        "predicted_delay_seconds", *weights(fact),
    )
    group = [*keys, "predicted_arrival_date_ny", "predicted_arrival_hour_ny"]
    parts = delay_histogram_parts(scoped, group, "predicted_delay_seconds", tolerance)
    return parts.select(*finish_delay_metrics(group))


def stop_route_delay_summary(fact: DataFrame, route_scope: DataFrame, tz: str = DEFAULT_TZ,
                             tolerance: int = DEFAULT_TOLERANCE_SECONDS) -> DataFrame:
    """Delay metrics per stop, in-scope route, local date and local hour."""
    return _local_date_hour_summary(fact, route_scope, ["stop_id", "route_id"], tz, tolerance)


def stop_delay_summary(fact: DataFrame, route_scope: DataFrame, tz: str = DEFAULT_TZ,
                       tolerance: int = DEFAULT_TOLERANCE_SECONDS) -> DataFrame:
    """Delay metrics per stop, local date and local hour, pooling the in-scope routes."""
    return _local_date_hour_summary(fact, route_scope, ["stop_id"], tz, tolerance)


def delay_rollups(fact: DataFrame, route_scope: DataFrame, tz: str = DEFAULT_TZ,
                  tolerance: int = DEFAULT_TOLERANCE_SECONDS) -> DataFrame:
    """Delay metrics for every mix of one or all in-scope routes, local dates and hours of the day; NULL means all.

    The metrics come from the delays themselves, so that medians are true ones.  Equal
    delays are counted before they are repeated for the eight kinds of groups.
    """
    keys = ["route_id", "predicted_arrival_date_ny", "predicted_arrival_hour_ny"]
    counts = scope_routes(fact, route_scope).where(F.col("predicted_delay_seconds").isNotNull()).select(
        "route_id", local_date("predicted_arrival_time", tz).alias(keys[1]), local_hour("predicted_arrival_time", tz).alias(keys[2]),
        "predicted_delay_seconds", weight_of(fact).alias(WEIGHT),
    ).groupBy(*keys, "predicted_delay_seconds").agg(F.sum(WEIGHT).alias(WEIGHT))
    mixes = [F.struct(*[F.lit(bool(mix >> i & 1)).alias(key) for i, key in enumerate(keys)]) for mix in range(8)]
    mixed = counts.withColumn("_one", F.explode(F.array(*mixes))).select(
        *[F.when(F.col(f"_one.{key}"), F.col(key)).alias(key) for key in keys], "predicted_delay_seconds", WEIGHT)
    return delay_histogram_parts(mixed, keys, "predicted_delay_seconds", tolerance).select(*finish_delay_metrics(keys))


def by_exact_mean() -> list[Column]:
    """Highest ``_sum / _n`` first, without rounding.

    Long division gives the whole quotient, then twice 18 digits of the remainder.  Two
    means of groups of fewer than 10^18 rows that agree in all three are equal.
    """
    rest = "CAST(pmod(_sum, _n) AS DECIMAL(19,0))"
    shifted = f"({rest} * 1000000000000000000BD)"
    shifted_again = f"(CAST({shifted} % _n AS DECIMAL(19,0)) * 1000000000000000000BD)"
    digits = ("(_sum - pmod(_sum, _n)) div _n", f"{shifted} div _n", f"{shifted_again} div _n")
    return [F.expr(part).desc() for part in digits]


def _top_by_mean(fact: DataFrame, route_scope: DataFrame, keys: list[str], k: int) -> DataFrame:
    delay = F.col("predicted_delay_seconds")
    sums = (
        scope_routes(fact, route_scope)
        .groupBy(*keys)
        .agg(F.count(delay).alias("_n"), F.sum(delay.cast("long")).alias("_sum"))
        .where(F.col("_n") > 0)
    )
    order = [*by_exact_mean(), *[F.col(key).asc() for key in keys]]
    top = sums.orderBy(*order).limit(k)
    ranked = top.withColumn("rank_position", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("rank_position").cast("int"),
        *keys,
        F.col("_n").cast("bigint").alias("prediction_count"),
        exact_mean_2dp("_sum", "_n").alias("avg_predicted_delay_seconds"),
    )


def top_stop_routes(fact: DataFrame, route_scope: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stop-route pairs with the highest mean delay; ties by stop then route."""
    return _top_by_mean(fact, route_scope, ["stop_id", "route_id"], k)


def top_stops(fact: DataFrame, route_scope: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stops with the highest mean delay over all in-scope fact rows; ties by stop."""
    return _top_by_mean(fact, route_scope, ["stop_id"], k)


def hourly_route_trend(route_mart: DataFrame) -> DataFrame:
    """Each route's hourly series in time order, numbered from 1; empty hours are not filled."""
    series = route_mart.where(F.col("predicted_arrival_hour_ts_ny").isNotNull())
    order = Window.partitionBy("route_id").orderBy("predicted_arrival_hour_ts_ny")
    return series.select(
        "route_id",
        F.row_number().over(order).cast("int").alias("hour_index"),
        "predicted_arrival_hour_ts_ny", "prediction_count", "avg_predicted_delay_seconds",
    )


def stop_route_delay_trend(stop_route_mart: DataFrame) -> DataFrame:
    """The hourly series of each stop and route in local time order, numbered from 1; empty hours are not filled."""
    hour = ["predicted_arrival_date_ny", "predicted_arrival_hour_ny"]
    order = Window.partitionBy("stop_id", "route_id").orderBy(*hour)
    return stop_route_mart.dropna(subset=hour).select(
        "stop_id", "route_id", F.row_number().over(order).cast("int").alias("hour_index"), *hour,
        "prediction_count", "avg_predicted_delay_seconds",
    )


def delay_histogram(fact: DataFrame, route_scope: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Predictions per in-scope route, local hour and minute of delay, rounded down; empty buckets are not filled."""
    keys = ["route_id", "predicted_arrival_hour_ts_ny", "delay_minute"]
    counts = scope_routes(fact, route_scope).where(F.col("predicted_delay_seconds").isNotNull()).select(
        "route_id",
        local_hour_start("predicted_arrival_time", tz).alias("predicted_arrival_hour_ts_ny"),
        F.expr("(predicted_delay_seconds - pmod(predicted_delay_seconds, 60)) div 60").alias("delay_minute"),
        weight_of(fact).alias(WEIGHT),
    ).groupBy(*keys).agg(F.sum(WEIGHT).alias("prediction_count"))
    return counts.select(
        "route_id",
        local_date("predicted_arrival_hour_ts_ny", tz).alias("predicted_arrival_date_ny"),
        local_hour("predicted_arrival_hour_ts_ny", tz).alias("predicted_arrival_hour_ny"),
        "predicted_arrival_hour_ts_ny", "delay_minute", "prediction_count",
    )


def slice_summary(route_mart: DataFrame, routes: Iterable[str], first_date: date, last_date: date,
                  first_hour: int, last_hour: int) -> DataFrame:
    """Route-mart rows of the given routes, local dates and local hours (all ranges inclusive)."""
    return route_mart.where(
        F.col("route_id").isin(list(routes))
        & F.col("predicted_arrival_date_ny").between(F.lit(first_date), F.lit(last_date))
        & F.col("predicted_arrival_hour_ny").between(F.lit(first_hour), F.lit(last_hour))
    )


def approx_route_delay_quantiles(fact: DataFrame, route_scope: DataFrame, tz: str = DEFAULT_TZ,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate delay quartiles per in-scope route and local hour.

    Uses Spark's mergeable quantile sketch, whose state per group is bounded
    by ``accuracy`` whatever the group's size; each quartile is a delay that
    occurs in the group, ranked within ``n / accuracy`` positions of the exact
    one.  The count is exact.
    """
    scoped = scope_routes(fact, route_scope).select(
        "route_id",
        local_hour_start("predicted_arrival_time", tz).alias("predicted_arrival_hour_ts_ny"),
        "predicted_delay_seconds",
    )
    delay = F.col("predicted_delay_seconds")
    grouped = scoped.groupBy("route_id", "predicted_arrival_hour_ts_ny").agg(
        F.count(delay).alias("_n"),
        F.percentile_approx(delay, [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return grouped.where(F.col("_n") > 0).select(
        "route_id", "predicted_arrival_hour_ts_ny",
        F.col("_n").cast("bigint").alias("prediction_count"),
        F.col("_q")[0].cast("bigint").alias("p25_delay_seconds"),
        F.col("_q")[1].cast("bigint").alias("p50_delay_seconds"),
        F.col("_q")[2].cast("bigint").alias("p75_delay_seconds"),
    )


MART_KEYS = {
    ROUTE_MART: ["route_id", "predicted_arrival_date_ny", "predicted_arrival_hour_ny", "predicted_arrival_hour_ts_ny"],
    STOP_ROUTE_MART: ["stop_id", "route_id", "predicted_arrival_date_ny", "predicted_arrival_hour_ny"],
    STOP_MART: ["stop_id", "predicted_arrival_date_ny", "predicted_arrival_hour_ny"],
}
MART_COLUMNS = {name: keys + list(METRIC_COLUMNS) for name, keys in MART_KEYS.items()}
