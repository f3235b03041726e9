-- Monthly spend against a budget of 500.00 with a warning level.
WITH m AS (
  SELECT date_trunc('month', CAST(ts AT TIME ZONE 'UTC' AS DATE))::DATE AS month,
         CAST(sum(cost) AS DECIMAL(22,2)) AS spend
  FROM cost_records GROUP BY 1)
SELECT month, spend, CAST(500.00 AS DECIMAL(12,2)) AS budget,
       CAST(spend - 500.00 AS DECIMAL(23,2)) AS variance,
       CAST(spend AS DOUBLE) * 100.0 / 500.0 AS used_percentage,
       CASE WHEN CAST(spend AS DOUBLE) * 100.0 / 500.0 >= 100 THEN 'over'
            WHEN CAST(spend AS DOUBLE) * 100.0 / 500.0 >= 80 THEN 'critical'
            WHEN CAST(spend AS DOUBLE) * 100.0 / 500.0 >= 50 THEN 'warning'
            ELSE 'ok' END AS level
FROM m
