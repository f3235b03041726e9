-- Uniqueness checks of order ids and customer ids; every row of a repeated value counts.
SELECT 'id' AS "column", (SELECT count(*) FROM serving_orders) AS element_count,
       coalesce(sum(n) FILTER (WHERE n > 1), 0) AS unexpected_count, coalesce(sum(n) FILTER (WHERE n > 1), 0) = 0 AS success
FROM (SELECT id, count(*) AS n FROM serving_orders WHERE id IS NOT NULL GROUP BY id) g
UNION ALL
SELECT 'customer_id' AS "column", (SELECT count(*) FROM serving_orders) AS element_count,
       coalesce(sum(n) FILTER (WHERE n > 1), 0) AS unexpected_count, coalesce(sum(n) FILTER (WHERE n > 1), 0) = 0 AS success
FROM (SELECT customer_id, count(*) AS n FROM serving_orders WHERE customer_id IS NOT NULL GROUP BY customer_id) g
