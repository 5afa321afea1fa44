"""Marts built from delay counts equal those of the fact; roll-ups equal metrics over the delays they cover."""

from statistics import median

from pyspark.sql import functions as F

from headway.functions.clock import local_date, local_hour
from headway.operators import marts
from headway.plans.model import TransitModel
from headway.sources import fact_store
from tests.conftest import data_root, rows_of_spark


def test_counts_of_parts_give_the_marts_of_the_whole(spark, scratch):
    model = TransitModel(spark, data_root("sf0.001"))
    fact = model.stored_fact
    early = F.col("ingested_at_utc") < F.lit("2026-10-30").cast("timestamp")
    parts = marts.delay_counts(fact.where(early)).unionByName(marts.delay_counts(fact.where(~early)))
    parts.write.parquet(f"{scratch}/counts")
    counts = spark.read.parquet(f"{scratch}/counts")
    for name, mart in model.marts_over(fact).items():
        assert rows_of_spark(model.marts_over(counts)[name]) == rows_of_spark(mart)
    assert rows_of_spark(marts.delay_histogram(counts, model.route_scope)) == rows_of_spark(marts.delay_histogram(fact, model.route_scope))


def test_stored_counts_hold_the_routes_in_scope_and_follow_it(spark, scratch):
    model = TransitModel(spark, data_root("sf0.001"))
    fact_store.write_full_fact(model.stored_fact, f"{scratch}/fact")
    routes = [row.route_id for row in model.stored_fact.select("route_id").distinct().orderBy("route_id").collect()]
    for chosen in (routes[:1], routes[:2], routes[1:2]):
        scope = spark.createDataFrame([(route,) for route in chosen], "route_id string")
        fact_store.current_counts(spark, f"{scratch}/fact", model.tz, scope)
        counted = spark.read.parquet(f"{scratch}/fact_delay_counts").groupBy("route_id").agg(F.sum("predictions"))
        expected = marts.scope_routes(model.stored_fact, scope).groupBy("route_id").count()
        assert rows_of_spark(counted) == rows_of_spark(expected)


def test_rollups_cover_every_mix_with_true_medians(spark):
    model = TransitModel(spark, data_root("sf0.001"))
    tz = "America/New_York"
    delays = marts.scope_routes(model.stored_fact, model.route_scope).where("predicted_delay_seconds is not null").select(
        "route_id", local_date("predicted_arrival_time", tz), local_hour("predicted_arrival_time", tz), "predicted_delay_seconds").collect()
    groups = {}
    for route, day, hour, delay in delays:
        for key in {(r, d, h) for r in (route, None) for d in (day, None) for h in (hour, None)}:
            groups.setdefault(key, []).append(delay)
    found = {tuple(r[:3]): r for r in marts.delay_rollups(model.stored_fact, model.route_scope).collect()}
    assert found.keys() == groups.keys()
    for key, values in groups.items():
        row = found[key]
        assert row.prediction_count == len(values) and float(row.median_predicted_delay_seconds) == median(values)
        assert abs(float(row.avg_predicted_delay_seconds) - sum(values) / len(values)) <= 0.00501
