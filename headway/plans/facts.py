"""Jobs that maintain the stored stop-prediction fact.

``full_refresh`` rebuilds the whole history after a logic or timetable
change.  ``incremental_refresh`` takes in the rows ingested after the stored
fact's newest row minus one hour and merges them by key; older rows stay as
they are until the next full refresh, so predictions that arrive later than
the lookback stay missing (``reconcile`` shows where).
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.clock import instant
from headway.operators import diagnostics, matching
from headway.operators.facts import counts_of_groups
from headway.plans.model import TransitModel
from headway.session import new_work_dir, prepare
from headway.sources import fact_store
from headway.sources.tables import RawTables


def full_refresh(spark: SparkSession, root: str, fact_path: str, model: TransitModel | None = None) -> DataFrame:
    """Rebuild the stored fact at ``fact_path`` from all history; returns the stored rows."""
    prepare(spark)
    fact_store.write_full_fact((model or TransitModel(spark, root)).fact_groups, fact_path)
    return fact_store.read_fact(spark, fact_path)


def full_refresh_fact(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild into a new folder under the shared folder; returns the stored rows."""
    return full_refresh(spark, root, f"{new_work_dir(spark, 'fact')}/fct_stop_predictions")


def lookback_batch(spark: SparkSession, root: str, fact_path: str, live_trips: DataFrame | None = None,
                   stop_updates: DataFrame | None = None) -> DataFrame:
    """Fact rows an incremental refresh of ``fact_path`` takes in: the fact rows ingested after the cutoff.

    The cutoff filter is applied to the raw updates below the fact join, so
    only recent predictions are joined and the schedule holds only the trips
    they mention.  Live trips and their matches still come from the whole
    history, because a prediction joins every match of its trip ID and date,
    including matches seen under another route in other captures; the batch
    therefore equals the full fact filtered by the cutoff.  On a cluster the
    live trips can be supplied from a table maintained at ingestion instead.
    """
    return _lookback_model(spark, root, fact_path, live_trips, stop_updates).fct_stop_predictions


def _lookback_model(spark: SparkSession, root: str, fact_path: str, live_trips: DataFrame | None, stop_updates: DataFrame | None) -> TransitModel:
    prepare(spark)
    updates = stop_updates if stop_updates is not None else RawTables(spark, root).stop_updates
    recent = fact_store.incremental_lookback(spark, updates, fact_path)
    return TransitModel(spark, root, stop_updates=updates, fact_updates=recent, live_trips=live_trips)


def incremental_refresh(spark: SparkSession, root: str, fact_path: str, work_dir: str | None = None,
                        live_trips: DataFrame | None = None, stop_updates: DataFrame | None = None) -> DataFrame:
    """Merge the lookback batch into the stored fact; returns the stored rows after the refresh."""
    prepare(spark)
    work = work_dir or new_work_dir(spark, "merge")
    batch = _lookback_model(spark, root, fact_path, live_trips, stop_updates).fact_groups
    fact_store.merge_fact(spark, fact_path, batch, f"{work}/rejected", work)
    return fact_store.read_fact(spark, fact_path)


def fact_by_timetable_in_force(spark: SparkSession, root: str, deliveries: Mapping[datetime, str]) -> DataFrame:
    """The fact with each prediction compared to the timetable in force when it was captured.

    ``deliveries`` gives the timetable variant that comes into force at each instant and
    holds until the next one.  Earlier captures give no rows.  ``timetable_valid_from`` is
    the start of the delivery used, so a later delivery changes no earlier capture's rows.
    Each delivery reads only its own captures of the history; live trips and service
    dates are those of the whole history.
    """
    live_trips = TransitModel(spark, root).realtime_trips
    starts = sorted(deliveries)
    facts = []
    for start, end in zip(starts, [*starts[1:], None]):
        captured = F.col("ingested_at_utc") >= instant(start)
        if end is not None:
            captured &= F.col("ingested_at_utc") < instant(end)
        model = TransitModel(spark, root, variant=deliveries[start], live_trips=live_trips,
                             fact_updates=RawTables(spark, root).stop_updates.where(captured))
        facts.append(model.fct_stop_predictions.withColumn("timetable_valid_from", instant(start)))
    return reduce(DataFrame.unionByName, facts)


def row_differences(spark: SparkSession, root: str, fact_path: str) -> DataFrame:
    """Rows that the stored fact lacks, has too many of, or holds with other values than upstream."""
    prepare(spark)
    return diagnostics.fact_row_differences(TransitModel(spark, root).fact_groups, fact_store.read_groups(spark, fact_path))


def reconcile(spark: SparkSession, root: str, fact_path: str) -> DataFrame:
    """Upstream fact rows against the stored fact per route and service date."""
    prepare(spark)
    model = TransitModel(spark, root)
    upstream = matching.comparison_counts(model.fact_updates, model.matched_schedule)
    return diagnostics.reconcile_fact(upstream, counts_of_groups(fact_store.read_groups(spark, fact_path)))
