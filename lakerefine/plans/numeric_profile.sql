-- Statistics of the numeric curated columns.
SELECT 'order_amount_usd' AS column_name, avg(CAST(order_amount_usd AS DOUBLE)) AS mean,
       median(CAST(order_amount_usd AS DOUBLE)) AS median, stddev_samp(CAST(order_amount_usd AS DOUBLE)) AS std,
       min(CAST(order_amount_usd AS DOUBLE)) AS min, max(CAST(order_amount_usd AS DOUBLE)) AS max,
       count(*) - count(order_amount_usd) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(order_amount_usd) AS DOUBLE) * 100.0 / count(*) END AS null_percentage
FROM serving_orders
UNION ALL
SELECT 'data_quality_score', avg(v), median(v), stddev_samp(v), min(v), max(v), count(*) - count(v),
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(v) AS DOUBLE) * 100.0 / count(*) END
FROM (SELECT CASE WHEN isnan(data_quality_score) THEN NULL ELSE data_quality_score END AS v FROM serving_orders) x
