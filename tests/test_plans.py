"""Physical plans: no cartesian products or nested loops, no Python outside feed decoding, pushed filters."""

import pytest

from headway.operators import marts
from headway.plans import checks, diagnostics, facts, models
from headway.plans.model import TransitModel
from headway.sources import fact_store
from tests.conftest import data_root, rows_of_spark

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [models.fct_stop_predictions, models.realtime_trip_matches, models.route_delay_summary,
        models.stop_route_delay_summary, models.stop_delay_summary, models.top_stop_routes,
        models.hourly_route_trend, models.approx_route_delay_quantiles, models.cancelled_services_by_date,
        checks.relationship_check, checks.unique_key_check, diagnostics.compare_schedules,
        diagnostics.suffix_fanout_without_calendar, diagnostics.snapshot_coverage]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_product_nested_loop_or_python(spark, job):
    text = plan_text(job(spark, data_root("sf0.001")))
    for node in FORBIDDEN:
        assert node not in text, f"{node} in plan of {job.__name__}"


def test_history_is_never_broadcast(spark):
    text = plan_text(TransitModel(spark, data_root("sf0.01")).fct_stop_predictions)
    for exchange in text.split("BroadcastExchange")[1:]:
        assert "gtfs_rt_stop_updates" not in exchange.split("Exchange")[0]


def test_lookback_cutoff_reaches_the_history_scan(spark, tmp_path):
    root = data_root("sf0.001")
    target = str(tmp_path / "fact")
    fact_store.write_full_fact(models.fct_stop_predictions(spark, root).where("ingested_at_utc < '2026-11-01'"), target)
    text = plan_text(facts.lookback_batch(spark, root, target))
    scans = [line for line in text.splitlines() if "gtfs_rt_stop_updates" in line and "PushedFilters" in line]
    assert any("GreaterThan(ingested_at_utc" in line for line in scans)


def test_history_scans_read_only_needed_columns(spark):
    text = plan_text(models.route_delay_summary(spark, data_root("sf0.001")))
    for line in text.splitlines():
        if "gtfs_rt_stop_updates" in line and "ReadSchema" in line:
            schema = line.split("ReadSchema: ")[1]
            assert "departure_time_epoch" not in schema and "entity_id" not in schema


def test_routes_out_of_scope_leave_before_the_history_is_shuffled(spark):
    model = TransitModel(spark, data_root("sf0.001"))
    assert rows_of_spark(model.scoped_fact) == rows_of_spark(
        marts.scope_routes(model.fct_stop_predictions, model.route_scope).select(model.scoped_fact.columns))
    plan = plan_text(model.scoped_fact)
    history = next(line for line in plan.splitlines() if "LeftSemi" in line and "trip_id" in line and "realtime_trip_id" not in line)
    assert "BroadcastHashJoin" in history
