"""hubtide: Spark jobs over code-hosting activity events.

The package reads hourly JSON-lines event files from a data lake, flattens
them into a date-partitioned activity table, keeps that table current
(daily loads, range backfills, idempotent reloads, upserts, streaming
ingestion) and builds quality checks, summary tables and analyses on top.

Layout:

* ``functions`` - column expressions (derived fields, UTC time helpers).
* ``sources``   - readers for the lake and for stored tables.
* ``operators`` - reusable DataFrame building blocks (flattening,
  deduplication, skew-safe top-k, sessions, graph iterations, sampling).
* ``plans``     - the jobs and reports users run.
* ``streaming`` - Structured Streaming ingestion and stream analytics.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
