-- Completeness and uniqueness score of the raw feed over the nine file columns.
WITH t AS (SELECT count(*) AS n, count(*) - count(id) AS n0, count(*) - count(customer_name) AS n1, count(*) - count(email) AS n2, count(*) - count(phone) AS n3, count(*) - count(address) AS n4, count(*) - count(order_date) AS n5, count(*) - count(order_amount) AS n6, count(*) - count(product_category) AS n7, count(*) - count(processing_timestamp) AS n8 FROM raw_orders),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT id, customer_name, email, phone, address, order_date, order_amount, product_category, processing_timestamp FROM raw_orders) x),
p AS (SELECT t.n AS total_records, (CASE WHEN t.n = 0 THEN 0.0 ELSE CAST(t.n0 AS DOUBLE) * 100.0 / CAST(t.n AS DOUBLE) END + CASE WHEN t.n = 0 THEN 0.0 ELSE CAST(t.n1 AS DOUBLE) * 100.0 / CAST(t.n AS DOUBLE) END + CASE WHEN t.n = 0 THEN 0.0 ELSE CAST(t.n2 AS DOUBLE) * 100.0 / CAST(t.n AS DOUBLE) END + CASE WHEN t.n = 0 THEN 0.0 ELSE CAST(t.n3 AS DOUBLE) * 100.0 / CAST(t.n AS DOUBLE) END + CASE WHEN t.n = 0 THEN 0.0 ELSE CAST(t.n4 AS DOUBLE) * 100.0 / CAST(t.n AS DOUBLE) END + CASE WHEN t.n = 0 THEN 0.0 ELSE CAST(t.n5 AS DOUBLE) * 100.0 / CAST(t.n AS DOUBLE) END + CASE WHEN t.n = 0 THEN 0.0 ELSE CAST(t.n6 AS DOUBLE) * 100.0 / CAST(t.n AS DOUBLE) END + CASE WHEN t.n = 0 THEN 0.0 ELSE CAST(t.n7 AS DOUBLE) * 100.0 / CAST(t.n AS DOUBLE) END + CASE WHEN t.n = 0 THEN 0.0 ELSE CAST(t.n8 AS DOUBLE) * 100.0 / CAST(t.n AS DOUBLE) END) / 9.0 AS mean_null_percentage,
             CASE WHEN t.n = 0 THEN 0.0 ELSE CAST(t.n - d.n AS DOUBLE) * 100.0 / CAST(t.n AS DOUBLE) END AS duplicate_percentage
      FROM t, d)
SELECT total_records, mean_null_percentage, duplicate_percentage,
       greatest(0.0, 100.0 - mean_null_percentage - duplicate_percentage) AS score FROM p
