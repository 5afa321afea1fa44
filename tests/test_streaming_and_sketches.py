"""Streaming marts equal batch marts across restarts; approximate quartiles stay within their error bound."""

import math

from pyspark.sql import functions as F

from headway.operators import marts
from headway.plans.model import TransitModel
from headway.sources import fact_store
from tests.conftest import data_root


def test_counts_of_files_read_only_dates_with_new_files(spark, scratch):
    model = TransitModel(spark, data_root("sf0.001"))
    fact, path, counts = model.stored_fact, f"{scratch}/fact", f"{scratch}/counts"
    total = lambda: fact_store.counts_of_files(spark, path, counts, "UTC", model.route_scope).agg(F.sum("predictions")).first()[0]
    files = lambda: set(spark.read.parquet(counts).inputFiles())
    scoped = marts.scope_routes(fact, model.route_scope)
    fact_store.write_full_fact(fact, path)
    assert total() == scoped.count()
    before = files()
    assert total() == scoped.count() and files() == before
    day = scoped.select(F.to_date("ingested_at_utc")).first()[0]
    more = fact.where(F.to_date("ingested_at_utc") == F.lit(day))
    fact_store.with_partition(more).write.mode("append").partitionBy(fact_store.PARTITION).parquet(path)
    assert total() == scoped.count() + marts.scope_routes(more, model.route_scope).count()
    assert files() != before and all(f"{fact_store.PARTITION}={day}/" in file for file in files() ^ before)


def test_approx_quartiles_within_bound(spark):
    model = TransitModel(spark, data_root("sf0.01"))
    approx = marts.approx_route_delay_quantiles(model.fct_stop_predictions, model.route_scope)
    scoped = marts.scope_routes(model.fct_stop_predictions, model.route_scope).where(
        F.col("predicted_delay_seconds").isNotNull())
    from headway.functions.clock import local_hour_start
    groups = {}
    for r in scoped.select("route_id", local_hour_start("predicted_arrival_time", "America/New_York").alias("h"),
                           "predicted_delay_seconds").collect():
        groups.setdefault((r.route_id, r.h), []).append(r.predicted_delay_seconds)
    rows = approx.collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = sorted(groups[(r.route_id, r.predicted_arrival_hour_ts_ny)])
        n = len(values)
        assert r.prediction_count == n
        slack = max(1, 0.01 * n)
        for q, got in ((0.25, r.p25_delay_seconds), (0.5, r.p50_delay_seconds), (0.75, r.p75_delay_seconds)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= slack
