"""The model graph over one folder of raw tables.

Raw tables -> staging -> service calendar -> trip matches -> comparisons ->
fact -> marts.  Each attribute is a lazily built DataFrame; Catalyst sees the
whole graph of a job at once, prunes unused columns down to the Parquet scans
and pushes filters into them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway import DEFAULT_TOLERANCE_SECONDS, DEFAULT_TZ
from headway.operators import facts, marts, matching, schedule, staging
from headway.session import new_work_dir, prepare
from headway.sources import fact_store
from headway.sources.tables import RawTables


class TransitModel:
    """Lazily built staging, intermediate, fact and mart DataFrames for one folder.

    ``stop_updates`` replaces the stored history (for a model of part of it).
    ``fact_updates`` restricts only the fact to some of the history's rows
    (a refresh batch) while live trips, and so trip matches, still come from
    the whole history: a prediction joins every match of its trip ID and
    service date whatever the route, so matches of other captures matter.
    ``live_trips`` supplies already-collected live trips (for instance a table
    maintained at ingestion) instead of aggregating the history.
    """

    def __init__(self, spark: SparkSession, root: str, tz: str = DEFAULT_TZ,
                 tolerance: int = DEFAULT_TOLERANCE_SECONDS, variant: str = staging.SUPPLEMENTED,
                 stop_updates: DataFrame | None = None, materialize: bool = True,
                 live_trips: DataFrame | None = None,
                 fact_updates: DataFrame | None = None):
        self.spark = prepare(spark)
        self.raw = RawTables(spark, root)
        self.tz = tz
        self.tolerance = tolerance
        self.variant = variant
        self._stop_updates = stop_updates
        self.materialize = materialize
        self._live_trips = live_trips
        self._fact_updates = fact_updates

    # staging
    @cached_property
    def stg_routes(self) -> DataFrame:
        return staging.stg_routes(self.raw.routes)

    @cached_property
    def stg_stops(self) -> DataFrame:
        return staging.stg_stops(self.raw.stops)

    @cached_property
    def stg_trips(self) -> DataFrame:
        return staging.stg_trips(self.raw.trips, self.variant)

    @cached_property
    def stg_stop_times(self) -> DataFrame:
        return staging.stg_stop_times(self.raw.stop_times, self.variant)

    @cached_property
    def stg_calendar(self) -> DataFrame:
        return staging.stg_calendar(self.raw.calendar)

    @cached_property
    def stg_calendar_dates(self) -> DataFrame:
        return staging.stg_calendar_dates(self.raw.calendar_dates)

    @cached_property
    def raw_stop_updates(self) -> DataFrame:
        return self._stop_updates if self._stop_updates is not None else self.raw.stop_updates

    @cached_property
    def stg_stop_updates(self) -> DataFrame:
        return staging.stg_stop_updates(self.raw_stop_updates)

    @cached_property
    def route_scope(self) -> DataFrame:
        return self.raw.route_scope

    # dimensions
    @cached_property
    def dim_routes(self) -> DataFrame:
        return staging.dim_routes(self.stg_routes)

    @cached_property
    def dim_stops(self) -> DataFrame:
        return staging.dim_stops(self.stg_stops)

    @cached_property
    def dim_trips(self) -> DataFrame:
        return staging.dim_trips(self.stg_trips)

    # service calendar
    @cached_property
    def realtime_dates(self) -> DataFrame:
        # Read from the distinct live trips, so one aggregation over the history serves both.
        return schedule.realtime_dates(self.realtime_trips)

    @cached_property
    def weekly_services_by_date(self) -> DataFrame:
        return schedule.weekly_services_by_date(self.realtime_dates, self.stg_calendar)

    @cached_property
    def added_services_by_date(self) -> DataFrame:
        return schedule.added_services_by_date(self.realtime_dates, self.stg_calendar_dates)

    @cached_property
    def cancelled_services_by_date(self) -> DataFrame:
        return schedule.cancelled_services_by_date(self.realtime_dates, self.stg_calendar, self.stg_calendar_dates)

    @cached_property
    def active_services_by_date(self) -> DataFrame:
        return schedule.active_services_by_date(self.realtime_dates, self.stg_calendar, self.stg_calendar_dates)

    # matching
    @cached_property
    def active_static_trips(self) -> DataFrame:
        return matching.active_static_trips(self.stg_trips, self.active_services_by_date)

    @cached_property
    def realtime_trips(self) -> DataFrame:
        """Distinct live trips, written once as a small table under the shared folder.

        The service dates, the matching and the suffix-length set all read
        this table, so the history is aggregated once; the write also cuts
        the lineage, so a lost executor does not send Spark back to the
        full history scan.
        """
        if self._live_trips is not None:
            return self._live_trips
        trips = matching.realtime_trips(self.raw_stop_updates)
        return self._written(trips, "live-trips") if self.materialize else trips

    @cached_property
    def realtime_trip_matches(self) -> DataFrame:
        lengths = matching.live_id_lengths(self.realtime_trips) if self.materialize else None
        return matching.realtime_trip_matches(self.realtime_trips, self.active_static_trips, lengths)

    def _written(self, df: DataFrame, label: str) -> DataFrame:
        path = new_work_dir(self.spark, label)
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def fact_updates(self) -> DataFrame:
        return self._fact_updates if self._fact_updates is not None else self.raw_stop_updates

    @cached_property
    def fact_matches(self) -> DataFrame:
        """The trip matches the fact needs.

        Without ``fact_updates`` these are all matches.  With them, only the
        live trips whose (trip ID, date) the batch mentions -- under any route
        -- are dated and matched, so a refresh costs in proportion to its
        batch; a match depends only on its own live trip and the timetable,
        so these rows equal the corresponding rows of the full matches.
        """
        if self._fact_updates is None:
            return self.realtime_trip_matches
        live = matching.live_trips_of_updates(self.realtime_trips, self._fact_updates)
        if self.materialize:
            live = self._written(live, "batch-live-trips")
        dates = schedule.realtime_dates(live)
        active = schedule.active_services_by_date(dates, self.stg_calendar, self.stg_calendar_dates)
        dated = matching.active_static_trips(self.stg_trips, active)
        lengths = matching.live_id_lengths(live) if self.materialize else None
        return matching.realtime_trip_matches(live, dated, lengths)

    @cached_property
    def matched_schedule(self) -> DataFrame:
        """Scheduled arrival of every stop of every matched live trip the fact needs, written once."""
        schedule_rows = matching.matched_schedule(self.fact_matches, self.stg_stop_times, self.tz)
        return self._written(schedule_rows, "schedule") if self.materialize else schedule_rows

    @cached_property
    def stop_prediction_comparisons(self) -> DataFrame:
        return matching.stop_prediction_comparisons(
            self.fact_matches, self.fact_updates, self.stg_stop_times, self.tz,
            schedule=self.matched_schedule,
        )

    # fact and marts
    @cached_property
    def fct_stop_predictions(self) -> DataFrame:
        return facts.fct_stop_predictions(self.stop_prediction_comparisons)

    @cached_property
    def scoped_fact(self) -> DataFrame:
        """The fact rows of the dashboard's routes, for everything that needs no others.

        The schedule is cut down to these routes first.  The live trip IDs left in it are
        written as a small table, so that Spark can broadcast them and drop all other
        predictions before it shuffles the history.
        """
        scheduled = marts.scope_routes(self.matched_schedule, self.route_scope)
        trips = scheduled.select(F.col("realtime_trip_id").alias("trip_id")).distinct()
        trips = self._written(trips, "scoped-trips") if self.materialize else trips
        return facts.fct_stop_predictions(matching.stop_prediction_comparisons(
            self.fact_matches, self.fact_updates.join(trips, "trip_id", "left_semi"), self.stg_stop_times, self.tz, schedule=scheduled))

    @cached_property
    def fact_groups(self) -> DataFrame:
        """The fact before it is multiplied out, no larger than the history and the schedule: the form to store it in."""
        return matching.comparison_groups(self.fact_updates, self.matched_schedule)

    @cached_property
    def dated_fact(self) -> DataFrame:
        """The fact with each ingestion date gathered in few tasks, in order of arrival; its rows are made after the last shuffle."""
        return facts.fct_stop_predictions(matching.comparisons_of_groups(fact_store.clustered(self.fact_groups)))

    @cached_property
    def stored_fact(self) -> DataFrame:
        """The fact written once under the shared folder, for jobs that read it many times."""
        return facts.fact_of_groups(self._written(self.fact_groups, "fact"))

    @cached_property
    def stored_trip_matches(self) -> DataFrame:
        """The trip matches written once, for jobs that read them many times."""
        return self._written(self.realtime_trip_matches, "trip-matches")

    @cached_property
    def stored_delay_counts(self) -> DataFrame:
        """The in-scope delay counts of the fact, from which all marts can be built in small reads."""
        return self._written(marts.delay_counts(self.scoped_fact, self.tz), "delay-counts")

    def marts_over(self, fact: DataFrame) -> dict[str, DataFrame]:
        """The three hourly marts over a given fact (the model's own, or a stored one)."""
        return {
            marts.ROUTE_MART: marts.route_delay_summary(fact, self.route_scope, self.tz, self.tolerance),
            marts.STOP_ROUTE_MART: marts.stop_route_delay_summary(fact, self.route_scope, self.tz, self.tolerance),
            marts.STOP_MART: marts.stop_delay_summary(fact, self.route_scope, self.tz, self.tolerance),
        }

    @cached_property
    def route_delay_summary(self) -> DataFrame:
        return marts.route_delay_summary(self.scoped_fact, self.route_scope, self.tz, self.tolerance)

    @cached_property
    def stop_route_delay_summary(self) -> DataFrame:
        return marts.stop_route_delay_summary(self.scoped_fact, self.route_scope, self.tz, self.tolerance)

    @cached_property
    def stop_delay_summary(self) -> DataFrame:
        return marts.stop_delay_summary(self.scoped_fact, self.route_scope, self.tz, self.tolerance)
