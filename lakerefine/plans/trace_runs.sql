-- One row per run: outcome, times, activities, and the first failed activity with its error.
WITH f AS (SELECT run_id, status, ts FROM pipeline_runs WHERE status IN ('Succeeded', 'Failed', 'Cancelled')),
e AS (SELECT run_id, status AS outcome, ts AS ended_at FROM f
      QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY ts DESC, status) = 1),
r AS (SELECT run_id, min(pipeline_name) AS pipeline_name, min(ts) AS started_at FROM pipeline_runs GROUP BY run_id),
a AS (SELECT run_id, count(DISTINCT activity_run_id) AS n,
             count(DISTINCT activity_run_id) FILTER (status = 'Failed') AS failed FROM activity_runs GROUP BY run_id),
m AS (SELECT run_id, ts, activity_name,
             CASE WHEN json_valid(error) THEN coalesce(json_extract_string(error, '$.message'), '') ELSE '' END AS message
      FROM activity_runs WHERE status = 'Failed'
      QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY ts, activity_name, message) = 1)
SELECT r.run_id, pipeline_name, coalesce(outcome, 'Unfinished') AS outcome, started_at, ended_at,
       coalesce(n, 0) AS activity_count, coalesce(failed, 0) AS failed_activity_count,
       activity_name AS failed_activity, message AS error_message
FROM r LEFT JOIN e USING (run_id) LEFT JOIN a USING (run_id) LEFT JOIN m USING (run_id)
