"""Outages, delay gains and causes of missing matches against plain Python over the same tables."""

import re
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from headway.operators import diagnostics as operators
from headway.plans import diagnostics
from headway.plans.model import TransitModel
from tests.conftest import data_root, rows_of_spark

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


def test_outages_are_longer_than_fifteen_minutes_exactly(spark):
    start = datetime(2026, 11, 1, 23, 50, 1)
    instants = [start, start, start + timedelta(minutes=15), start + timedelta(minutes=30, microseconds=1), start + timedelta(hours=3, minutes=2)]
    rows = operators.feed_outages(spark.createDataFrame([(i,) for i in instants], "ingested_at_utc timestamp")).collect()
    assert sorted(tuple(r) for r in rows) == [
        (instants[2], instants[3], 900, 2), (instants[3], instants[4], 9119, 29)]


@SCALES
def test_gains_add_up_along_each_train(spark, scale):
    model = TransitModel(spark, data_root(scale))
    visits = defaultdict(lambda: defaultdict(list))
    for r in model.fct_stop_predictions.collect():
        if r.realtime_trip_id and r.predicted_delay_seconds is not None and r.predicted_arrival_time != datetime(1970, 1, 1):
            train = (r.realtime_trip_id, r.static_trip_id, r.realtime_trip_start_date, r.route_id)
            visits[train][r.stop_id].append((r.ingested_at_utc, r.predicted_delay_seconds, r.scheduled_arrival_utc))
    gains = defaultdict(list)
    for train, stops in visits.items():
        once = sorted((v[0][2], stop, max(v)[1]) for stop, v in stops.items() if len({x[2] for x in v}) == 1)
        for (_, a, before), (_, b, after) in zip(once, once[1:]):
            gains[train[3], a, b].append(after - before)
    found = diagnostics.delay_gain_by_segment(spark, data_root(scale)).collect()
    assert {tuple(r[:3]): r.runs for r in found} == {key: len(g) for key, g in gains.items()}
    for r in found:
        values = gains[tuple(r[:3])]
        assert r.mean_gain_seconds == pytest.approx(sum(values) / len(values))


@SCALES
def test_causes_of_unmatched_trips(spark, scale):
    root = data_root(scale)
    model, regular = TransitModel(spark, root), TransitModel(spark, root, variant="regular")
    trips = [(r.trip_id, r.route_id) for r in model.stg_trips.collect()]
    dated = defaultdict(list)
    for r in model.active_static_trips.collect():
        dated[r.service_date].append((r.trip_id, r.route_id))
    updates = rows_of_spark(model.stg_stop_updates.select("trip_id", "start_date", "route_id"))
    matched = {(r.realtime_trip_id, r.realtime_trip_start_date, r.route_id) for r in regular.realtime_trip_matches.collect() if r.match_status == "matched"}
    origin = lambda text: m.groups() if (m := re.fullmatch(r"([0-9]{6})_(.*)", text, re.DOTALL)) else None
    expected = {}
    for r in model.realtime_trip_matches.where("match_status = 'unmatched'").collect():
        live, day, route = r.realtime_trip_id, r.realtime_trip_start_date, r.route_id
        on_day, mine = dated[day] if day else [], origin(live)
        theirs = [origin(t.partition("_")[2]) for t, other in on_day if other == route and "_" in t]
        shifts = [abs(int(o[0]) - int(mine[0])) for o in theirs if o and mine and o[1] == mine[1]]
        expected[live, day, route] = (
            updates[live, day, route], any(t.endswith(live) and other == route for t, other in trips),
            any(t.endswith(live) and other != route for t, other in on_day), (live, day, route) in matched, min(shifts, default=None))
    found = diagnostics.unmatched_trip_causes(spark, root).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == expected and len(found) == len(expected)
