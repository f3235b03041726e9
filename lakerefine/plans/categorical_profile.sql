-- Distinct values, mode (ties to the smallest text) and nulls of text and date columns.
SELECT 'id' AS column_name,
       (SELECT count(DISTINCT id) FROM serving_orders) AS unique_count,
       (SELECT v FROM (SELECT CAST(id AS VARCHAR) AS v, count(*) AS k FROM serving_orders WHERE id IS NOT NULL GROUP BY 1) g ORDER BY k DESC, v LIMIT 1) AS most_common,
       coalesce((SELECT max(k) FROM (SELECT count(*) AS k FROM serving_orders WHERE id IS NOT NULL GROUP BY id) g), 0) AS most_common_count,
       (SELECT count(*) - count(id) FROM serving_orders) AS null_count,
       (SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(id) AS DOUBLE) * 100.0 / count(*) END FROM serving_orders) AS null_percentage
UNION ALL
SELECT 'customer_id' AS column_name,
       (SELECT count(DISTINCT customer_id) FROM serving_orders) AS unique_count,
       (SELECT v FROM (SELECT CAST(customer_id AS VARCHAR) AS v, count(*) AS k FROM serving_orders WHERE customer_id IS NOT NULL GROUP BY 1) g ORDER BY k DESC, v LIMIT 1) AS most_common,
       coalesce((SELECT max(k) FROM (SELECT count(*) AS k FROM serving_orders WHERE customer_id IS NOT NULL GROUP BY customer_id) g), 0) AS most_common_count,
       (SELECT count(*) - count(customer_id) FROM serving_orders) AS null_count,
       (SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(customer_id) AS DOUBLE) * 100.0 / count(*) END FROM serving_orders) AS null_percentage
UNION ALL
SELECT 'customer_name' AS column_name,
       (SELECT count(DISTINCT customer_name) FROM serving_orders) AS unique_count,
       (SELECT v FROM (SELECT CAST(customer_name AS VARCHAR) AS v, count(*) AS k FROM serving_orders WHERE customer_name IS NOT NULL GROUP BY 1) g ORDER BY k DESC, v LIMIT 1) AS most_common,
       coalesce((SELECT max(k) FROM (SELECT count(*) AS k FROM serving_orders WHERE customer_name IS NOT NULL GROUP BY customer_name) g), 0) AS most_common_count,
       (SELECT count(*) - count(customer_name) FROM serving_orders) AS null_count,
       (SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(customer_name) AS DOUBLE) * 100.0 / count(*) END FROM serving_orders) AS null_percentage
UNION ALL
SELECT 'email_hash' AS column_name,
       (SELECT count(DISTINCT email_hash) FROM serving_orders) AS unique_count,
       (SELECT v FROM (SELECT CAST(email_hash AS VARCHAR) AS v, count(*) AS k FROM serving_orders WHERE email_hash IS NOT NULL GROUP BY 1) g ORDER BY k DESC, v LIMIT 1) AS most_common,
       coalesce((SELECT max(k) FROM (SELECT count(*) AS k FROM serving_orders WHERE email_hash IS NOT NULL GROUP BY email_hash) g), 0) AS most_common_count,
       (SELECT count(*) - count(email_hash) FROM serving_orders) AS null_count,
       (SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(email_hash) AS DOUBLE) * 100.0 / count(*) END FROM serving_orders) AS null_percentage
UNION ALL
SELECT 'phone_masked' AS column_name,
       (SELECT count(DISTINCT phone_masked) FROM serving_orders) AS unique_count,
       (SELECT v FROM (SELECT CAST(phone_masked AS VARCHAR) AS v, count(*) AS k FROM serving_orders WHERE phone_masked IS NOT NULL GROUP BY 1) g ORDER BY k DESC, v LIMIT 1) AS most_common,
       coalesce((SELECT max(k) FROM (SELECT count(*) AS k FROM serving_orders WHERE phone_masked IS NOT NULL GROUP BY phone_masked) g), 0) AS most_common_count,
       (SELECT count(*) - count(phone_masked) FROM serving_orders) AS null_count,
       (SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(phone_masked) AS DOUBLE) * 100.0 / count(*) END FROM serving_orders) AS null_percentage
UNION ALL
SELECT 'address_normalized' AS column_name,
       (SELECT count(DISTINCT address_normalized) FROM serving_orders) AS unique_count,
       (SELECT v FROM (SELECT CAST(address_normalized AS VARCHAR) AS v, count(*) AS k FROM serving_orders WHERE address_normalized IS NOT NULL GROUP BY 1) g ORDER BY k DESC, v LIMIT 1) AS most_common,
       coalesce((SELECT max(k) FROM (SELECT count(*) AS k FROM serving_orders WHERE address_normalized IS NOT NULL GROUP BY address_normalized) g), 0) AS most_common_count,
       (SELECT count(*) - count(address_normalized) FROM serving_orders) AS null_count,
       (SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(address_normalized) AS DOUBLE) * 100.0 / count(*) END FROM serving_orders) AS null_percentage
UNION ALL
SELECT 'order_date' AS column_name,
       (SELECT count(DISTINCT order_date) FROM serving_orders) AS unique_count,
       (SELECT v FROM (SELECT CAST(order_date AS VARCHAR) AS v, count(*) AS k FROM serving_orders WHERE order_date IS NOT NULL GROUP BY 1) g ORDER BY k DESC, v LIMIT 1) AS most_common,
       coalesce((SELECT max(k) FROM (SELECT count(*) AS k FROM serving_orders WHERE order_date IS NOT NULL GROUP BY order_date) g), 0) AS most_common_count,
       (SELECT count(*) - count(order_date) FROM serving_orders) AS null_count,
       (SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(order_date) AS DOUBLE) * 100.0 / count(*) END FROM serving_orders) AS null_percentage
UNION ALL
SELECT 'product_category_standardized' AS column_name,
       (SELECT count(DISTINCT product_category_standardized) FROM serving_orders) AS unique_count,
       (SELECT v FROM (SELECT CAST(product_category_standardized AS VARCHAR) AS v, count(*) AS k FROM serving_orders WHERE product_category_standardized IS NOT NULL GROUP BY 1) g ORDER BY k DESC, v LIMIT 1) AS most_common,
       coalesce((SELECT max(k) FROM (SELECT count(*) AS k FROM serving_orders WHERE product_category_standardized IS NOT NULL GROUP BY product_category_standardized) g), 0) AS most_common_count,
       (SELECT count(*) - count(product_category_standardized) FROM serving_orders) AS null_count,
       (SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(product_category_standardized) AS DOUBLE) * 100.0 / count(*) END FROM serving_orders) AS null_percentage
