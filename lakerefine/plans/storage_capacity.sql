-- Mean used capacity per storage resource over the last day.
SELECT resource, avg(value) AS avg_used_capacity
FROM resource_metrics
WHERE ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  AND provider = 'MICROSOFT.STORAGE' AND metric_name = 'UsedCapacity'
GROUP BY resource
ORDER BY avg_used_capacity DESC NULLS LAST, resource
