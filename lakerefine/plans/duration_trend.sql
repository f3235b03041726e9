-- Daily duration statistics of successful runs per pipeline over the last week.
SELECT time_bucket(INTERVAL '1 day', ts) AS day, pipeline_name,
       avg(duration_ms)::DOUBLE AS avg_duration_ms,
       quantile_disc(duration_ms, 0.95) AS p95_duration_ms,
       max(duration_ms) AS max_duration_ms
FROM pipeline_runs
WHERE ts > TIMESTAMPTZ '2024-03-25 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  AND status = 'Succeeded'
GROUP BY 1, 2
