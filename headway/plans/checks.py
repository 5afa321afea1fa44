"""The data-quality suite as jobs over a folder of raw tables.

Each check returns its findings; an empty result passes.  The rule lists
below are the suite the models are held to: grains, required columns,
unique columns, accepted values, relationships and mart contracts.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import marts, quality
from headway.plans.contracts import MART_CONTRACTS
from headway.plans.model import TransitModel
from headway.session import new_work_dir

STOP_UPDATE_REQUIRED = (
    "trip_id", "stop_id", "ingested_at_utc", "feed_generated_at", "route_id", "arrival_time", "departure_time",
)


def stop_updates_grain_check(spark: SparkSession, root: str) -> DataFrame:
    """Repeated (trip_id, stop_id, ingested_at_utc) keys in the staged stop updates."""
    model = TransitModel(spark, root)
    return quality.find_repeated_grain(model.stg_stop_updates, ["trip_id", "stop_id", "ingested_at_utc"]).select(
        "trip_id", "stop_id", "ingested_at_utc", F.col("row_count").cast("bigint")
    )


def trip_match_grain_check(spark: SparkSession, root: str) -> DataFrame:
    """Live trips (trip, date) with more than one row in the trip matches."""
    model = TransitModel(spark, root)
    keys = ["realtime_trip_id", "realtime_trip_start_date"]
    return quality.find_repeated_grain(model.realtime_trip_matches, keys).select(
        *keys, F.col("row_count").cast("bigint")
    )


def fact_grain_check(spark: SparkSession, root: str) -> DataFrame:
    """Repeated (realtime_trip_id, stop_id, ingested_at_utc) keys in the fact."""
    model = TransitModel(spark, root)
    keys = ["realtime_trip_id", "stop_id", "ingested_at_utc"]
    return quality.find_repeated_grain(model.fct_stop_predictions, keys).select(*keys, F.col("row_count").cast("bigint"))


def calendar_exception_grain_check(spark: SparkSession, root: str) -> DataFrame:
    """Services with more than one exception row on one date."""
    model = TransitModel(spark, root)
    return quality.find_repeated_grain(model.stg_calendar_dates, ["service_id", "date"]).select(
        "service_id", "date", F.col("row_count").cast("bigint")
    )


def stop_updates_not_null_check(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the required staged stop-update columns."""
    return quality.count_nulls(TransitModel(spark, root).stg_stop_updates, STOP_UPDATE_REQUIRED)


def unique_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values in the columns declared unique."""
    m = TransitModel(spark, root)
    rules = [
        (m.stg_routes, "stg_routes", "route_id"),
        (m.dim_routes, "dim_routes", "route_id"),
        (m.stg_stops, "stg_stops", "stop_id"),
        (m.dim_stops, "dim_stops", "stop_id"),
        (m.stg_trips, "stg_trips", "trip_id"),
        (m.dim_trips, "dim_trips", "trip_id"),
        (m.stg_calendar, "stg_calendar", "service_id"),
        (m.route_scope, "route_scope", "route_id"),
    ]
    return quality.union_findings(spark, [quality.find_repeated_values(df, rel, col) for df, rel, col in rules])


def accepted_values_check(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the accepted sets of the accepted-value rules."""
    m = TransitModel(spark, root)
    built = m.marts_over(m.stored_delay_counts)
    rules = [(m.stg_trips, "stg_trips", "direction_id", [0, 1])]
    rules += [(m.stg_calendar, "stg_calendar", day, [0, 1])
              for day in ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")]
    rules += [
        (m.stg_calendar_dates, "stg_calendar_dates", "exception_type", [1, 2]),
        (m.stg_calendar_dates, "stg_calendar_dates", "exception_action", ["add_service", "remove_service"]),
        (m.realtime_trip_matches, "realtime_trip_matches", "match_status", ["matched", "unmatched"]),
    ]
    hours = list(range(24))
    rules += [(built[name], name, "predicted_arrival_hour_ny", hours) for name in built]
    return quality.union_findings(
        spark, [quality.find_unaccepted_values(df, rel, col, values) for df, rel, col, values in rules]
    )


RELATIONSHIP_RULES = [
    ("stg_trips", "route_id", "stg_routes", "route_id"),
    ("stg_stop_times", "trip_id", "stg_trips", "trip_id"),
    ("stg_stop_times", "stop_id", "stg_stops", "stop_id"),
    ("stg_stop_updates", "route_id", "stg_routes", "route_id"),
    ("stg_stop_updates", "stop_id", "stg_stops", "stop_id"),
    ("realtime_trip_matches", "static_trip_id", "stg_trips", "trip_id"),
    ("stop_prediction_comparisons", "static_trip_id", "stg_trips", "trip_id"),
    ("stop_prediction_comparisons", "stop_id", "stg_stops", "stop_id"),
    ("fct_stop_predictions", "static_trip_id", "dim_trips", "trip_id"),
    ("fct_stop_predictions", "stop_id", "dim_stops", "stop_id"),
    ("fct_stop_predictions", "route_id", "dim_routes", "route_id"),
    (marts.ROUTE_MART, "route_id", "dim_routes", "route_id"),
    (marts.STOP_ROUTE_MART, "stop_id", "dim_stops", "stop_id"),
    (marts.STOP_ROUTE_MART, "route_id", "dim_routes", "route_id"),
    (marts.STOP_MART, "stop_id", "dim_stops", "stop_id"),
    ("route_scope", "route_id", "dim_routes", "route_id"),
]


def _orphans(spark: SparkSession, relations: dict[str, DataFrame]) -> dict[tuple[str, str], DataFrame]:
    """The findings of every relationship rule, by child and column.

    Each child's keys are counted once and stored.  The comparisons are the fact without
    its delay, so they share its counts.
    """
    work, found = new_work_dir(spark, "keys"), {}
    children: dict[str, set[str]] = {}
    shared = {"stop_prediction_comparisons": "fct_stop_predictions"}
    for child, column, *_ in RELATIONSHIP_RULES:
        children.setdefault(shared.get(child, child), set()).add(column)
    for child, columns in children.items():
        quality.key_counts(relations[child], sorted(columns)).write.parquet(f"{work}/{child}")
    for child, column, parent, parent_column in RELATIONSHIP_RULES:
        counts = spark.read.schema("column_name string, value string, row_count bigint").parquet(f"{work}/{shared.get(child, child)}")
        found[child, column] = quality.find_orphan_keys(counts, child, column, relations[parent], parent_column)
    return found


def relationship_check(spark: SparkSession, root: str) -> DataFrame:
    """Child keys without a parent row, over the relationship rules.

    The fact is stored once, and the marts come from its delay counts.
    """
    m = TransitModel(spark, root)
    names = ("stg_trips", "stg_routes", "stg_stops", "stg_stop_times", "stg_stop_updates", "realtime_trip_matches",
             "dim_trips", "dim_stops", "dim_routes", "route_scope")
    relations = {name: getattr(m, name) for name in names} | {"fct_stop_predictions": m.stored_fact} | m.marts_over(m.stored_delay_counts)
    return quality.union_findings(spark, list(_orphans(spark, relations).values()))


MISMATCH_SCHEMA = "mart_name string, column_name string, expected_type string, actual_type string"


def mart_schema_mismatches(spark: SparkSession, built: dict[str, DataFrame]) -> DataFrame:
    """One row per difference between each built mart's schema and its contract."""
    rows = [
        (name, m.column_name, m.expected_type, m.actual_type)
        for name, df in built.items()
        for m in quality.schema_mismatches(df.schema, MART_CONTRACTS[name])
    ]
    return spark.createDataFrame(rows, MISMATCH_SCHEMA)


def mart_contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the three marts, then compare the stored tables with their contracts."""
    model = TransitModel(spark, root)
    work = new_work_dir(spark, "contract")
    stored = {}
    for name, mart in model.marts_over(model.stored_delay_counts).items():
        mart.write.parquet(f"{work}/{name}")
        stored[name] = spark.read.parquet(f"{work}/{name}")
    return mart_schema_mismatches(spark, stored)


def source_freshness(spark: SparkSession, root: str, now: datetime | None = None,
                     warn_after_seconds: int = 900, error_after_seconds: int = 1800) -> DataFrame:
    """Age of the newest stored capture at ``now`` (default: the current time) with its status."""
    moment = now or datetime.now(timezone.utc)
    model = TransitModel(spark, root)
    return quality.freshness(model.raw_stop_updates, "ingested_at_utc", moment, warn_after_seconds, error_after_seconds)


# The rule suite ------------------------------------------------------------------------------

NOT_NULL_RULES = {
    "stg_routes": ("route_id", "loaded_at_utc"),
    "stg_stops": ("stop_id", "loaded_at_utc"),
    "stg_trips": ("trip_id", "route_id", "direction_id", "loaded_at_utc"),
    "stg_stop_times": ("trip_id", "stop_id", "arrival_time", "departure_time", "stop_sequence", "loaded_at_utc"),
    "stg_stop_updates": STOP_UPDATE_REQUIRED,
    "stg_calendar": ("service_id", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday",
                     "start_date", "end_date", "loaded_at_utc"),
    "stg_calendar_dates": ("service_id", "date", "exception_type", "exception_action", "loaded_at_utc"),
    "active_services_by_date": ("service_date", "weekday_name", "service_id"),
    "realtime_trips": ("trip_id", "start_date", "route_id"),
    "realtime_trip_matches": ("realtime_trip_id", "realtime_trip_start_date", "route_id", "match_status"),
    "stop_prediction_comparisons": ("realtime_trip_id", "stop_id", "ingested_at_utc", "static_trip_id",
                                    "realtime_trip_start_date", "scheduled_arrival_utc"),
    "dim_routes": ("route_id",),
    "dim_stops": ("stop_id",),
    "dim_trips": ("trip_id",),
    "fct_stop_predictions": ("static_trip_id", "stop_id", "route_id"),
    marts.ROUTE_MART: ("route_id", "predicted_arrival_hour_ts_ny", "predicted_arrival_date_ny",
                       "predicted_arrival_hour_ny", "prediction_count"),
    marts.STOP_ROUTE_MART: ("stop_id", "route_id", "predicted_arrival_date_ny", "predicted_arrival_hour_ny",
                            "prediction_count"),
    marts.STOP_MART: ("stop_id", "predicted_arrival_date_ny", "predicted_arrival_hour_ny", "prediction_count"),
    "route_scope": ("route_id",),
}

GRAIN_RULES = {
    "stg_stop_times": ("trip_id", "stop_sequence"),
    "stg_calendar_dates": ("service_id", "date"),
    "stg_stop_updates": ("trip_id", "stop_id", "ingested_at_utc"),
    "active_services_by_date": ("service_date", "service_id"),
    "realtime_trips": ("trip_id", "start_date", "route_id"),
    "realtime_trip_matches": ("realtime_trip_id", "realtime_trip_start_date"),
    "stop_prediction_comparisons": ("realtime_trip_id", "stop_id", "ingested_at_utc"),
    "fct_stop_predictions": ("realtime_trip_id", "stop_id", "ingested_at_utc"),
    marts.ROUTE_MART: ("route_id", "predicted_arrival_hour_ts_ny"),
    marts.STOP_ROUTE_MART: ("stop_id", "route_id", "predicted_arrival_date_ny", "predicted_arrival_hour_ny"),
    marts.STOP_MART: ("stop_id", "predicted_arrival_date_ny", "predicted_arrival_hour_ny"),
}

REPORT_SCHEMA = "table_name string, rule string, severity string, failures bigint, status string"
WARNING_RULES = {("stg_stop_updates", "relationship:stop_id")}


def _report_row(table: str, rule: str, failures: DataFrame, count_column: str = "row_count") -> DataFrame:
    severity = "warn" if (table, rule) in WARNING_RULES else "error"
    total = F.coalesce(F.sum(count_column), F.lit(0)).cast("bigint")
    return failures.agg(total.alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(severity).alias("severity"),
        "failures",
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail" if severity == "error" else "warn"))
        .alias("status"),
    )


def quality_report(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """Evaluate the whole rule suite: one row per rule with its failing-row count and status.

    Rules: required columns, unique columns, grains, accepted values,
    relationships, mart contracts and source freshness.  Every rule is an
    error except the stop-update stop relationship, which only warns.  The
    fact and marts are stored once in a work folder so that the rules on
    them read stored tables instead of recomputing the model.
    """
    from headway.plans.facts import full_refresh

    model = TransitModel(spark, root)
    work = new_work_dir(spark, "quality")
    fact = full_refresh(spark, root, f"{work}/fct_stop_predictions")
    built = model.marts_over(fact)
    stored_marts = {}
    for name, mart in built.items():
        mart.write.parquet(f"{work}/{name}")
        stored_marts[name] = spark.read.parquet(f"{work}/{name}")
    relations = {
        "stg_routes": model.stg_routes, "stg_stops": model.stg_stops, "stg_trips": model.stg_trips,
        "stg_stop_times": model.stg_stop_times, "stg_stop_updates": model.stg_stop_updates,
        "stg_calendar": model.stg_calendar, "stg_calendar_dates": model.stg_calendar_dates,
        "active_services_by_date": model.active_services_by_date, "realtime_trips": model.realtime_trips,
        "realtime_trip_matches": model.stored_trip_matches,
        "stop_prediction_comparisons": fact.drop("predicted_delay_seconds"),
        "dim_routes": model.dim_routes, "dim_stops": model.dim_stops, "dim_trips": model.dim_trips,
        "fct_stop_predictions": fact, "route_scope": model.route_scope, **stored_marts,
    }
    rows: list[DataFrame] = []
    for table, columns in NOT_NULL_RULES.items():
        # one scan per table counts the NULLs of all its required columns
        counts = quality.count_nulls(relations[table], columns)
        rows.append(counts.select(
            F.lit(table).alias("table_name"), F.concat(F.lit("not_null:"), "column_name").alias("rule"),
            F.lit("error").alias("severity"), F.col("null_rows").alias("failures"),
            F.when(F.col("null_rows") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
        ))
    matched = relations["realtime_trip_matches"].where(F.col("match_status") == "matched")
    rows.append(_report_row("realtime_trip_matches", "not_null:service_id (matched)",
                            quality.count_nulls(matched, ["service_id"]), "null_rows"))
    for table, columns in GRAIN_RULES.items():
        rows.append(_report_row(table, "unique_grain:" + ",".join(columns),
                                quality.find_repeated_grain(relations[table], list(columns))))

    for relation, column in [("stg_routes", "route_id"), ("dim_routes", "route_id"), ("stg_stops", "stop_id"),
                             ("dim_stops", "stop_id"), ("stg_trips", "trip_id"), ("dim_trips", "trip_id"),
                             ("stg_calendar", "service_id"), ("route_scope", "route_id")]:
        rows.append(_report_row(relation, f"unique:{column}",
                                quality.find_repeated_values(relations[relation], relation, column)))

    accepted_rules = [("stg_trips", "direction_id", [0, 1])]
    accepted_rules += [("stg_calendar", day, [0, 1]) for day in staging_weekdays()]
    accepted_rules += [("stg_calendar_dates", "exception_type", [1, 2]),
                       ("stg_calendar_dates", "exception_action", ["add_service", "remove_service"]),
                       ("realtime_trip_matches", "match_status", ["matched", "unmatched"])]
    accepted_rules += [(name, "predicted_arrival_hour_ny", list(range(24))) for name in stored_marts]
    for table, column, values in accepted_rules:
        rows.append(_report_row(table, f"accepted_values:{column}",
                                quality.find_unaccepted_values(relations[table], table, column, values)))

    for (child, column), orphans in _orphans(spark, relations).items():
        rows.append(_report_row(child, f"relationship:{column}", orphans))

    contract_rows = []
    for name, mart in stored_marts.items():
        failures = len(quality.schema_mismatches(mart.schema, MART_CONTRACTS[name]))
        contract_rows.append((name, "contract", "error", failures, "pass" if failures == 0 else "fail"))
    fresh = source_freshness(spark, root, now).select(
        F.lit("gtfs_rt_stop_updates").alias("table_name"), F.lit("freshness:ingested_at_utc").alias("rule"),
        F.lit("error").alias("severity"),
        F.when(F.col("status") == "pass", 0).otherwise(1).cast("bigint").alias("failures"),
        F.when(F.col("status") == "pass", "pass").when(F.col("status") == "warn", "warn")
        .otherwise("fail").alias("status"),
    )
    report = rows[0]
    for frame in rows[1:] + [spark.createDataFrame(contract_rows, REPORT_SCHEMA), fresh]:
        report = report.unionByName(frame)
    return report


def staging_weekdays() -> tuple[str, ...]:
    from headway.operators.staging import WEEKDAY_COLUMNS

    return WEEKDAY_COLUMNS


class QualityGateError(RuntimeError):
    """Raised when an error-severity rule fails; warnings do not block."""


def require_passing(report: DataFrame) -> list:
    """Raise ``QualityGateError`` if any error rule failed; return the warning rows otherwise."""
    failed = report.where(F.col("status") == "fail").collect()
    if failed:
        raise QualityGateError(f"{len(failed)} rules failed: " + ", ".join(f"{r.table_name}.{r.rule}" for r in failed))
    return report.where(F.col("status") == "warn").collect()
