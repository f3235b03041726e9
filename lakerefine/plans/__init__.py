"""End-to-end jobs. Each public job takes ``(spark, root, ...)`` where ``root``
is the folder holding the input tables as ``<name>.parquet``.

A ``<job>.sql`` file beside the modules states in plain SQL, over the same
tables, what the job of that name returns; the tests run it on DuckDB and
compare."""
