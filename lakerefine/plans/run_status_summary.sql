-- Per pipeline over the last day: runs, successes, failures, running, success rate (2 places, half up).
SELECT pipeline_name,
       count(*) AS total_runs,
       count(*) FILTER (WHERE status = 'Succeeded') AS succeeded_runs,
       count(*) FILTER (WHERE status = 'Failed') AS failed_runs,
       count(*) FILTER (WHERE status = 'Running') AS running_runs,
       ((20000 * count(*) FILTER (WHERE status = 'Succeeded') + count(*)) // (2 * count(*))) / 100.0 AS success_rate
FROM pipeline_runs
WHERE ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY pipeline_name
ORDER BY total_runs DESC, pipeline_name
