-- Duration statistics of the last day's successful activities; p95 is nearest-rank.
SELECT activity_name,
       avg(duration_ms)::DOUBLE AS avg_duration_ms,
       min(duration_ms) AS min_duration_ms,
       max(duration_ms) AS max_duration_ms,
       quantile_disc(duration_ms, 0.95) AS p95_duration_ms
FROM activity_runs
WHERE ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  AND status = 'Succeeded'
GROUP BY activity_name
ORDER BY avg_duration_ms DESC NULLS LAST, activity_name
