-- Failures of a pipeline that follow each other within 30 minutes, one row per incident.
WITH f AS (SELECT pipeline_name, ts, run_id, NULL AS activity_run_id, error FROM pipeline_runs WHERE status = 'Failed'
           UNION ALL SELECT pipeline_name, ts, run_id, activity_run_id, error FROM activity_runs WHERE status = 'Failed'),
m AS (SELECT *, nullif(CASE WHEN json_valid(error) THEN json_extract_string(error, '$.message') END, '') AS message,
             coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS opens
      FROM f WINDOW w AS (PARTITION BY pipeline_name ORDER BY ts)),
i AS (SELECT *, sum(opens::INT) OVER (PARTITION BY pipeline_name ORDER BY ts RANGE UNBOUNDED PRECEDING) AS incident FROM m)
SELECT pipeline_name, min(ts) AS started_at, max(ts) AS ended_at, count(DISTINCT run_id) AS failed_runs,
       count(DISTINCT activity_run_id) AS failed_activities,
       first(message ORDER BY ts, message) FILTER (message IS NOT NULL) AS first_error
FROM i GROUP BY pipeline_name, incident
