-- Hourly mean of the data-factory run metric over the whole log.
SELECT time_bucket(INTERVAL '1 hour', ts) AS hour, avg(value) AS avg_value
FROM resource_metrics
WHERE provider = 'MICROSOFT.DATAFACTORY' AND metric_name = 'PipelineRuns'
GROUP BY 1
