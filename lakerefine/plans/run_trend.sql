-- Log rows per UTC hour and status over the last week.
SELECT time_bucket(INTERVAL '1 hour', ts) AS hour, status, count(*) AS run_count
FROM pipeline_runs
WHERE ts > TIMESTAMPTZ '2024-03-25 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY 1, 2
