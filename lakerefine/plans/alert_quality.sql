-- Tumbling 15-minute avg of ActivityRunsEnded per resource; windows with values that breach < 0.95.
WITH w AS (
  SELECT resource, time_bucket(INTERVAL '15 minutes', ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
         avg(value)::DOUBLE AS observed, count(value) AS n
  FROM resource_metrics
  WHERE metric_name = 'ActivityRunsEnded'
  GROUP BY 1, 2)
SELECT 'data_quality' AS rule, resource, window_start, window_start + INTERVAL '15 minutes' AS window_end,
       observed, CAST(0.95 AS DOUBLE) AS threshold
FROM w WHERE n > 0 AND observed < 0.95
