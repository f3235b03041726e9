-- Failed activities of the last day with the error message, newest first.
SELECT ts, pipeline_name, activity_name, run_id,
       CASE WHEN json_valid(error) THEN coalesce(json_extract_string(error, '$.message'), '') ELSE '' END AS error_message,
       duration_ms
FROM activity_runs
WHERE ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  AND status = 'Failed'
ORDER BY ts DESC
