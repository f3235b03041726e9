"""lakerefine: Spark-native curation, data-quality and operations analytics.

The package turns a raw order feed into a trusted, masked, scored table, checks
whole tables against declarative expectations, publishes them through
partitioned writes and keyed upserts, and answers reliability, error, cost and
access questions over the logs of the system that runs the loads.

Layout:

* ``functions``  -- Column expressions (cleansing, masking, parsing, time buckets, JSON).
* ``operators``  -- DataFrame -> DataFrame building blocks (dedup, rules, numbering,
  profiles, expectations, telemetry aggregates, threshold alerts, linking).
* ``sources``    -- readers and writers (dated scans, CSV/JSON/JDBC, curated folders,
  upserts, reports).
* ``plans``      -- end-to-end jobs composed from the operators, each a function of
  ``(spark, root, ...)`` where ``root`` is the folder holding the input tables.
* ``streaming``  -- Structured Streaming versions of staging, curation, counts, feeds
  and alerts.
"""

__version__ = "0.1.0"
