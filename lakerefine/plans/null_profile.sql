-- Nulls per raw column.
SELECT 'id' AS column_name, count(*) - count(id) AS null_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(id) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) END AS null_percentage FROM raw_orders
UNION ALL
SELECT 'customer_name' AS column_name, count(*) - count(customer_name) AS null_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(customer_name) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) END AS null_percentage FROM raw_orders
UNION ALL
SELECT 'email' AS column_name, count(*) - count(email) AS null_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(email) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) END AS null_percentage FROM raw_orders
UNION ALL
SELECT 'phone' AS column_name, count(*) - count(phone) AS null_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(phone) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) END AS null_percentage FROM raw_orders
UNION ALL
SELECT 'address' AS column_name, count(*) - count(address) AS null_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(address) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) END AS null_percentage FROM raw_orders
UNION ALL
SELECT 'order_date' AS column_name, count(*) - count(order_date) AS null_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(order_date) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) END AS null_percentage FROM raw_orders
UNION ALL
SELECT 'order_amount' AS column_name, count(*) - count(order_amount) AS null_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(order_amount) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) END AS null_percentage FROM raw_orders
UNION ALL
SELECT 'product_category' AS column_name, count(*) - count(product_category) AS null_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(product_category) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) END AS null_percentage FROM raw_orders
UNION ALL
SELECT 'processing_timestamp' AS column_name, count(*) - count(processing_timestamp) AS null_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(processing_timestamp) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) END AS null_percentage FROM raw_orders
UNION ALL
SELECT 'landing_date' AS column_name, count(*) - count(landing_date) AS null_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(landing_date) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) END AS null_percentage FROM raw_orders
