"""Each kind of check catches a fault injected into otherwise clean rows."""

from datetime import datetime

import pytest

from headway.operators import quality
from headway.plans.contracts import MART_CONTRACTS


def test_repeated_grain_groups_nulls_together(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", "x"), ("b", "x")], "k string, d string")
    rows = {(r.k, r.d, r.row_count) for r in quality.find_repeated_grain(df, ["k", "d"]).collect()}
    assert rows == {("a", None, 2)}
    clean = spark.createDataFrame([("a", "x"), ("b", "x")], "k string, d string")
    assert quality.find_repeated_grain(clean, ["k", "d"]).count() == 0


def test_count_nulls_reports_every_column(spark):
    df = spark.createDataFrame([("a", None), (None, None), ("", "x")], "p string, q string")
    assert {(r.column_name, r.null_rows) for r in quality.count_nulls(df, ["p", "q"]).collect()} == {("p", 1), ("q", 2)}


def test_repeated_values_ignore_nulls(spark):
    df = spark.createDataFrame([("KX",), ("KX",), (None,), (None,), ("A",)], "route_id string")
    rows = [tuple(r) for r in quality.find_repeated_values(df, "stg_routes", "route_id").collect()]
    assert rows == [("stg_routes", "route_id", "KX", 2)]


def test_unaccepted_values_let_null_pass(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "exception_type int")
    rows = [tuple(r) for r in quality.find_unaccepted_values(df, "stg_calendar_dates", "exception_type", [1, 2]).collect()]
    assert rows == [("stg_calendar_dates", "exception_type", "3", 2)]


def test_orphans_compare_exactly(spark):
    child = spark.createDataFrame([("Q",), ("q",), ("Q ",), (None,), ("Q",)], "route_id string")
    parent = spark.createDataFrame([("Q",)], "route_id string")
    rows = {tuple(r) for r in quality.find_orphans(child, "stg_trips", "route_id", parent, "route_id").collect()}
    assert rows == {("stg_trips", "route_id", "q", 1), ("stg_trips", "route_id", "Q ", 1)}


def test_contract_mismatches(spark):
    contract = MART_CONTRACTS["stop_delay_summary"]
    good = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in contract))
    assert quality.schema_mismatches(good.schema, contract) == []
    bad = good.withColumn("prediction_count", good["prediction_count"].cast("int")).drop("pct_roughly_on_time") \
              .withColumn("extra", good["stop_id"])
    found = {(m.column_name, m.expected_type, m.actual_type) for m in quality.schema_mismatches(bad.schema, contract)}
    assert found == {("prediction_count", "bigint", "int"), ("pct_roughly_on_time", "decimal(23,2)", None),
                     ("extra", None, "string")}
    with pytest.raises(quality.ContractError):
        quality.enforce_contract(bad, "stop_delay_summary", contract)


@pytest.mark.parametrize("minutes,status", [(10, "pass"), (15, "pass"), (20, "warn"), (30, "warn"), (40, "error")])
def test_freshness_limits(spark, minutes, status):
    df = spark.createDataFrame([(datetime(2026, 11, 9, 12, 0),)], "ingested_at_utc timestamp")
    now = datetime(2026, 11, 9, 12, minutes) if minutes < 60 else None
    row = quality.freshness(df, "ingested_at_utc", now).first()
    assert (row.age_seconds, row.status) == (minutes * 60, status)


def test_freshness_gate_blocks_on_error(spark):
    df = spark.createDataFrame([(datetime(2026, 11, 9, 11, 0),)], "ingested_at_utc timestamp")
    with pytest.raises(quality.StaleSourceError):
        quality.require_fresh(quality.freshness(df, "ingested_at_utc", datetime(2026, 11, 9, 12, 0)))
    assert quality.require_fresh(quality.freshness(df, "ingested_at_utc", datetime(2026, 11, 9, 11, 5))) == "pass"


def test_gate_blocks_on_errors_and_returns_warnings(spark):
    from headway.plans.checks import REPORT_SCHEMA, QualityGateError, require_passing

    rows = [("t", "unique:a", "error", 0, "pass"), ("t", "relationship:b", "warn", 3, "warn")]
    assert [r.rule for r in require_passing(spark.createDataFrame(rows, REPORT_SCHEMA))] == ["relationship:b"]
    with pytest.raises(QualityGateError, match="t.unique:c"):
        require_passing(spark.createDataFrame([*rows, ("t", "unique:c", "error", 1, "fail")], REPORT_SCHEMA))
