-- Tumbling 5-minute avg of UsedCapacity per resource; windows with values that breach > 80.
WITH w AS (
  SELECT resource, time_bucket(INTERVAL '5 minutes', ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
         avg(value)::DOUBLE AS observed, count(value) AS n
  FROM resource_metrics
  WHERE metric_name = 'UsedCapacity'
  GROUP BY 1, 2)
SELECT 'storage_capacity' AS rule, resource, window_start, window_start + INTERVAL '5 minutes' AS window_end,
       observed, CAST(80 AS DOUBLE) AS threshold
FROM w WHERE n > 0 AND observed > 80
