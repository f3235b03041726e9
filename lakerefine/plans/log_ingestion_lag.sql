-- Per log table: rows, whole-row repeats, rows later than 10 minutes, and lag percentiles in seconds.
SELECT 'pipeline_runs' AS table_name, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pipeline_runs) d) AS repeated_rows,
       count(*) FILTER (WHERE ingested_at > ts + INTERVAL 600 SECOND) AS late_rows,
       quantile_disc((epoch_us(ingested_at) - epoch_us(ts)) / 1000000.0, 0.5) AS p50_lag_s, quantile_disc((epoch_us(ingested_at) - epoch_us(ts)) / 1000000.0, 0.99) AS p99_lag_s,
       max((epoch_us(ingested_at) - epoch_us(ts)) / 1000000.0) AS max_lag_s
FROM pipeline_runs
UNION ALL
SELECT 'activity_runs' AS table_name, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activity_runs) d) AS repeated_rows,
       count(*) FILTER (WHERE ingested_at > ts + INTERVAL 600 SECOND) AS late_rows,
       quantile_disc((epoch_us(ingested_at) - epoch_us(ts)) / 1000000.0, 0.5) AS p50_lag_s, quantile_disc((epoch_us(ingested_at) - epoch_us(ts)) / 1000000.0, 0.99) AS p99_lag_s,
       max((epoch_us(ingested_at) - epoch_us(ts)) / 1000000.0) AS max_lag_s
FROM activity_runs
UNION ALL
SELECT 'notebook_runs' AS table_name, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM notebook_runs) d) AS repeated_rows,
       count(*) FILTER (WHERE ingested_at > ts + INTERVAL 600 SECOND) AS late_rows,
       quantile_disc((epoch_us(ingested_at) - epoch_us(ts)) / 1000000.0, 0.5) AS p50_lag_s, quantile_disc((epoch_us(ingested_at) - epoch_us(ts)) / 1000000.0, 0.99) AS p99_lag_s,
       max((epoch_us(ingested_at) - epoch_us(ts)) / 1000000.0) AS max_lag_s
FROM notebook_runs
UNION ALL
SELECT 'resource_metrics' AS table_name, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM resource_metrics) d) AS repeated_rows,
       count(*) FILTER (WHERE ingested_at > ts + INTERVAL 600 SECOND) AS late_rows,
       quantile_disc((epoch_us(ingested_at) - epoch_us(ts)) / 1000000.0, 0.5) AS p50_lag_s, quantile_disc((epoch_us(ingested_at) - epoch_us(ts)) / 1000000.0, 0.99) AS p99_lag_s,
       max((epoch_us(ingested_at) - epoch_us(ts)) / 1000000.0) AS max_lag_s
FROM resource_metrics
UNION ALL
SELECT 'storage_logs' AS table_name, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM storage_logs) d) AS repeated_rows,
       count(*) FILTER (WHERE ingested_at > ts + INTERVAL 600 SECOND) AS late_rows,
       quantile_disc((epoch_us(ingested_at) - epoch_us(ts)) / 1000000.0, 0.5) AS p50_lag_s, quantile_disc((epoch_us(ingested_at) - epoch_us(ts)) / 1000000.0, 0.99) AS p99_lag_s,
       max((epoch_us(ingested_at) - epoch_us(ts)) / 1000000.0) AS max_lag_s
FROM storage_logs
UNION ALL
SELECT 'signin_logs' AS table_name, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM signin_logs) d) AS repeated_rows,
       count(*) FILTER (WHERE ingested_at > ts + INTERVAL 600 SECOND) AS late_rows,
       quantile_disc((epoch_us(ingested_at) - epoch_us(ts)) / 1000000.0, 0.5) AS p50_lag_s, quantile_disc((epoch_us(ingested_at) - epoch_us(ts)) / 1000000.0, 0.99) AS p99_lag_s,
       max((epoch_us(ingested_at) - epoch_us(ts)) / 1000000.0) AS max_lag_s
FROM signin_logs
