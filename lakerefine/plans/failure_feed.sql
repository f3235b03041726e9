-- Failed activities of the last day with the raw error text, newest first.
SELECT ts, activity_name, error, pipeline_name
FROM activity_runs
WHERE ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  AND status = 'Failed'
ORDER BY ts DESC
