"""Differences and counts of facts that are compared as groups, without making their rows first."""

from datetime import date, datetime

from pyspark.sql import functions as F

from headway.operators import diagnostics, matching
from headway.operators.facts import counts_of_groups, fact_of_groups, groups_of_fact
from headway.plans.model import TransitModel
from headway.sources import fact_store
from tests.conftest import data_root, rows_of_spark

DAY = date(2026, 11, 2)


def groups(spark, predicted, scheduled, trip=""):
    """One group with a prediction and an arrival for each given minute; a minute of None stands for NULL."""
    at = lambda hour, minute: None if minute is None else datetime(2026, 11, 2, hour, minute)
    due = lambda minute: None if minute is None else minute * 60
    return spark.createDataFrame([(trip, DAY, "s", [(at(9, m), at(8, m or 0)) for m in predicted],
                                   [(f"S{m}", "Q", at(9, m), due(m)) for m in scheduled], DAY)], fact_store.GROUP_SCHEMA)


def test_facts_grouped_differently_do_not_differ(spark):
    whole = groups(spark, [1, 2, None], [10, 20, None])
    parts = groups(spark, [2], [None, 10, 20]).union(groups(spark, [None, 1], [20])).union(groups(spark, [1, None], [None, 10]))
    assert diagnostics.fact_row_differences(whole, parts).count() == 0
    assert diagnostics.fact_row_differences(groups_of_fact(fact_of_groups(whole)), whole).count() == 0


def test_changed_missing_and_repeated_rows_are_found(spark):
    upstream = groups(spark, [1, 2], [10]).union(groups(spark, [5], [10], "t")).union(groups(spark, [5], [10], "t"))
    stored = groups(spark, [1], [10]).union(groups(spark, [2], [11])).union(groups(spark, [5], [10], "t"))
    found = diagnostics.fact_row_differences(upstream, stored).select(
        "realtime_trip_id", "static_trip_id", F.minute("predicted_arrival_time"), "upstream_copies", "stored_copies")
    assert sorted(map(tuple, found.collect())) == [("", "S10", 2, 1, 0), ("", "S11", 2, 0, 1), ("t", "S10", 5, 2, 1)]


def test_rows_are_made_only_after_the_one_shuffle(spark):
    found = diagnostics.fact_row_differences(groups(spark, [1], [10]), groups(spark, [1], [10]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
    assert "Generate" not in plan[plan.index("Exchange "):]


def test_counts_are_those_of_the_rows(spark):
    model = TransitModel(spark, data_root("sf0.001"))
    expected = rows_of_spark(model.fct_stop_predictions.groupBy("route_id", "realtime_trip_start_date").count())
    assert expected
    assert rows_of_spark(matching.comparison_counts(model.fact_updates, model.matched_schedule)) == expected
    assert rows_of_spark(counts_of_groups(model.fact_groups)) == expected
