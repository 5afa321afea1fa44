"""Transit-delay analytics on Spark.

The package turns a GTFS timetable and an archive of GTFS-Realtime stop
predictions into a stop-prediction fact (predicted minus scheduled arrival)
and hourly delay marts, with data-quality checks and diagnostics.

Layout:

* ``sources``    -- readers and writers at the edges: raw tables, timetable
  files, feed payload decoding, snapshot ingestion.
* ``functions``  -- column expressions: text casts, service-time clocks,
  local-hour buckets and the delay metric set.
* ``operators``  -- DataFrame-to-DataFrame steps: staging, service calendar,
  trip matching, fact, marts, quality checks and diagnostics.
* ``plans``      -- whole jobs over a folder of tables, taking
  ``(spark, root)``: what a scheduler or a user runs.
* ``streaming``  -- the same jobs as Structured Streaming queries.
"""

DEFAULT_TZ = "America/New_York"
DEFAULT_TOLERANCE_SECONDS = 60
