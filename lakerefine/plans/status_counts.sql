-- Log rows per pipeline and status over the last day.
SELECT pipeline_name, status, count(*) AS run_count
FROM pipeline_runs
WHERE ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY pipeline_name, status
