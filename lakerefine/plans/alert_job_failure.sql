-- Tumbling 5-minute sum of jobRunsTotal per resource; windows with values that breach > 0.
WITH w AS (
  SELECT resource, time_bucket(INTERVAL '5 minutes', ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
         sum(value)::DOUBLE AS observed, count(value) AS n
  FROM resource_metrics
  WHERE metric_name = 'jobRunsTotal'
  GROUP BY 1, 2)
SELECT 'job_failure' AS rule, resource, window_start, window_start + INTERVAL '5 minutes' AS window_end,
       observed, CAST(0 AS DOUBLE) AS threshold
FROM w WHERE n > 0 AND observed > 0
