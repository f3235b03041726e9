-- Per activity and pipeline over the last day: runs, successes, failures, success rate.
SELECT activity_name, pipeline_name,
       count(*) AS total_activities,
       count(*) FILTER (WHERE status = 'Succeeded') AS succeeded_activities,
       count(*) FILTER (WHERE status = 'Failed') AS failed_activities,
       ((20000 * count(*) FILTER (WHERE status = 'Succeeded') + count(*)) // (2 * count(*))) / 100.0 AS success_rate
FROM activity_runs
WHERE ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY activity_name, pipeline_name
ORDER BY failed_activities DESC, activity_name, pipeline_name
