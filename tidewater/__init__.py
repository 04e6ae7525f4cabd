"""tidewater: event-log analytics on Spark.

Keyed running aggregates, event-time, session and count windows, late-data
handling, timer alerts, event-sequence matching, two-stream reconciliation and
connectors, written as DataFrame-in, DataFrame-out functions that run the same
on a laptop and on a cluster.

Layout:

* ``sources``   -- table loaders with fixed schemas, file, topic, store and
  catalog connectors, and the raw sensor-feed parser.
* ``functions`` -- column-level helpers: event time, JSON payloads, text split.
* ``operators`` -- reusable operators: bucketed prefix scans, aggregates,
  windows, top-n, de-duplication, joins, lateness, timers, sequence matching.
* ``plans``     -- ready-made jobs over the event-log tables; each is a function
  ``(spark, root) -> DataFrame`` where ``root`` is the folder of Parquet tables.
* ``streaming`` -- the same jobs on Structured Streaming.
"""

__version__ = "0.1.0"
