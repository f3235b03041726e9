-- Range checks of amount and score, nulls skipped.
SELECT 'order_amount_usd' AS "column", count(*) AS element_count,
       count(*) FILTER (WHERE order_amount_usd IS NOT NULL AND NOT (order_amount_usd BETWEEN 0.01 AND 1000000)) AS unexpected_count,
       count(*) FILTER (WHERE order_amount_usd IS NOT NULL AND NOT (order_amount_usd BETWEEN 0.01 AND 1000000)) = 0 AS success
FROM serving_orders
UNION ALL
SELECT 'data_quality_score', count(*),
       count(*) FILTER (WHERE data_quality_score IS NOT NULL AND NOT (data_quality_score BETWEEN 0 AND 100)),
       count(*) FILTER (WHERE data_quality_score IS NOT NULL AND NOT (data_quality_score BETWEEN 0 AND 100)) = 0
FROM serving_orders
