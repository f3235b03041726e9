-- Daily cost, distinct runs that day, and cost per run.
WITH c AS (
  SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS usage_date, CAST(sum(cost) AS DECIMAL(22,2)) AS daily_cost
  FROM cost_records GROUP BY 1),
r AS (
  SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS usage_date, count(DISTINCT run_id) AS run_count
  FROM pipeline_runs GROUP BY 1)
SELECT c.usage_date, c.daily_cost, coalesce(r.run_count, 0) AS run_count,
       CASE WHEN coalesce(r.run_count, 0) > 0 THEN CAST(c.daily_cost AS DOUBLE) / r.run_count END AS cost_per_run
FROM c LEFT JOIN r ON c.usage_date = r.usage_date
