-- Days on which a resource group cost far more than on the 28 days before.
WITH c AS (SELECT lower(resource_group) AS resource_group, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS usage_date, cost FROM cost_records),
d AS (SELECT CAST(unnest(generate_series(min(usage_date), max(usage_date), INTERVAL 1 DAY)) AS DATE) AS usage_date FROM c),
s AS (SELECT g.resource_group, d.usage_date, coalesce(sum(c.cost), 0) AS daily_cost
      FROM (SELECT DISTINCT resource_group FROM c) g CROSS JOIN d
      LEFT JOIN c ON c.resource_group = g.resource_group AND c.usage_date = d.usage_date GROUP BY ALL),
h AS (SELECT *, count(*) OVER w AS known, avg(CAST(daily_cost AS DOUBLE)) OVER w AS expected_cost,
             avg(CAST(daily_cost AS DOUBLE)) OVER w + 3 * stddev_samp(CAST(daily_cost AS DOUBLE)) OVER w AS limit_cost
      FROM s WINDOW w AS (PARTITION BY resource_group ORDER BY usage_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT resource_group, usage_date, daily_cost, expected_cost, limit_cost
FROM h WHERE known = 28 AND daily_cost >= limit_cost + 0.01
