-- Hourly totals of the four dashboard metrics over the last day.
SELECT time_bucket(INTERVAL '1 hour', ts) AS bucket, metric_name, sum(value) AS value
FROM resource_metrics
WHERE ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  AND metric_name IN ('PipelineRunsEnded', 'ActivityRunsEnded', 'UsedCapacity', 'jobRunsTotal')
GROUP BY 1, 2
