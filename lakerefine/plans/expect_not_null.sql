-- Null checks of the key curated columns.
SELECT 'id' AS "column", count(*) AS element_count, count(*) - count(id) AS unexpected_count, count(*) = count(id) AS success FROM serving_orders
UNION ALL
SELECT 'customer_id' AS "column", count(*) AS element_count, count(*) - count(customer_id) AS unexpected_count, count(*) = count(customer_id) AS success FROM serving_orders
UNION ALL
SELECT 'customer_name' AS "column", count(*) AS element_count, count(*) - count(customer_name) AS unexpected_count, count(*) = count(customer_name) AS success FROM serving_orders
UNION ALL
SELECT 'order_date' AS "column", count(*) AS element_count, count(*) - count(order_date) AS unexpected_count, count(*) = count(order_date) AS success FROM serving_orders
UNION ALL
SELECT 'order_amount_usd' AS "column", count(*) AS element_count, count(*) - count(order_amount_usd) AS unexpected_count, count(*) = count(order_amount_usd) AS success FROM serving_orders
