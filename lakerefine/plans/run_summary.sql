-- Summary of the curation run for landing day 2024-03-31.
WITH d AS (SELECT DISTINCT * FROM raw_orders WHERE landing_date = DATE '2024-03-31'),
c AS (SELECT id, trim(upper(customer_name), ' ') AS customer_name, customer_name AS raw_name, email, phone, address,
             order_date, order_amount, product_category, processing_timestamp, landing_date,
             CASE WHEN regexp_full_match(regexp_replace(lower(email), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x{85}]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x{85}]+$', '', 'g'), '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}') THEN regexp_replace(lower(email), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x{85}]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x{85}]+$', '', 'g') END AS email_cleaned, CASE WHEN length(regexp_replace(phone, '[^\p{Nd}]', '', 'g')) = 10 THEN regexp_replace(phone, '[^\p{Nd}]', '', 'g') WHEN length(regexp_replace(phone, '[^\p{Nd}]', '', 'g')) = 11 AND starts_with(regexp_replace(phone, '[^\p{Nd}]', '', 'g'), '1') THEN substr(regexp_replace(phone, '[^\p{Nd}]', '', 'g'), 2, 10) END AS digits,
             replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(upper(address), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x{85}]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x{85}]+$', '', 'g'), ' STREET', ' ST'), ' AVENUE', ' AVE'), ' ROAD', ' RD'), ' BOULEVARD', ' BLVD'), ' DRIVE', ' DR'), ' LANE', ' LN'), ' COURT', ' CT'), ' PLACE', ' PL'), ' APARTMENT', ' APT'), ' SUITE', ' STE'), ' UNIT', ' UNIT') AS address_normalized, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS order_date_parsed,
             CASE WHEN regexp_full_match(order_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(order_amount AS DECIMAL(10,2)) END AS order_amount_decimal, trim(upper(product_category), ' ') AS product_category_standardized
      FROM d),
k AS (SELECT *, '(' || substr(digits, 1, 3) || ') ' || substr(digits, 4, 3) || '-' || substr(digits, 7, 4) AS phone_cleaned, 'user_' || substr(sha256(email_cleaned), 1, 8) || '@masked.com' AS email_hash, CASE WHEN digits IS NULL THEN NULL WHEN length(digits) >= 7 THEN substr(digits, 1, 3) || '***' || right(digits, 4) ELSE '***-***-****' END AS phone_masked
      FROM c WHERE order_amount_decimal > 0 AND order_date_parsed IS NOT NULL
               AND customer_name IS NOT NULL AND length(customer_name) >= 2),
n AS (SELECT *, row_number() OVER (ORDER BY customer_name ASC NULLS FIRST, email_hash ASC NULLS FIRST, id ASC NULLS FIRST, processing_timestamp ASC NULLS FIRST, landing_date ASC NULLS FIRST, order_amount ASC NULLS FIRST, order_date ASC NULLS FIRST, email ASC NULLS FIRST, phone ASC NULLS FIRST, address ASC NULLS FIRST, product_category ASC NULLS FIRST, raw_name ASC NULLS FIRST) AS rn FROM k),
s AS (SELECT count(*) AS records,
             CASE WHEN count(*) = 0 THEN 100.0 ELSE greatest(0.0, 100.0 - (CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(id) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) END + CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(customer_name) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) END + CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(email) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) END + CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(phone) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) END + CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(address) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) END + CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(order_date) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) END + CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(order_amount) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) END + CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(product_category) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) END + CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(processing_timestamp) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) END + CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(email_cleaned) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) END + CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(phone_cleaned) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) END + CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(address_normalized) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) END + CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(order_date_parsed) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) END + CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(order_amount_decimal) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) END + CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(product_category_standardized) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) END + CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(email_hash) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) END + CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) - count(phone_masked) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) END) / 19.0) END AS score
      FROM n),
r AS (SELECT * FROM raw_orders WHERE landing_date = DATE '2024-03-31'),
t AS (SELECT count(*) AS n, count(*) - count(id) AS n0, count(*) - count(customer_name) AS n1, count(*) - count(email) AS n2, count(*) - count(phone) AS n3, count(*) - count(address) AS n4, count(*) - count(order_date) AS n5, count(*) - count(order_amount) AS n6, count(*) - count(product_category) AS n7, count(*) - count(processing_timestamp) AS n8 FROM r),
d9 AS (SELECT count(*) AS n FROM (SELECT DISTINCT id, customer_name, email, phone, address, order_date, order_amount, product_category, processing_timestamp FROM r) x),
d10 AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM r) x),
i AS (SELECT t.n AS initial_records,
             greatest(0.0, 100.0 - (CASE WHEN t.n = 0 THEN 0.0 ELSE CAST(t.n0 AS DOUBLE) * 100.0 / CAST(t.n AS DOUBLE) END + CASE WHEN t.n = 0 THEN 0.0 ELSE CAST(t.n1 AS DOUBLE) * 100.0 / CAST(t.n AS DOUBLE) END + CASE WHEN t.n = 0 THEN 0.0 ELSE CAST(t.n2 AS DOUBLE) * 100.0 / CAST(t.n AS DOUBLE) END + CASE WHEN t.n = 0 THEN 0.0 ELSE CAST(t.n3 AS DOUBLE) * 100.0 / CAST(t.n AS DOUBLE) END + CASE WHEN t.n = 0 THEN 0.0 ELSE CAST(t.n4 AS DOUBLE) * 100.0 / CAST(t.n AS DOUBLE) END + CASE WHEN t.n = 0 THEN 0.0 ELSE CAST(t.n5 AS DOUBLE) * 100.0 / CAST(t.n AS DOUBLE) END + CASE WHEN t.n = 0 THEN 0.0 ELSE CAST(t.n6 AS DOUBLE) * 100.0 / CAST(t.n AS DOUBLE) END + CASE WHEN t.n = 0 THEN 0.0 ELSE CAST(t.n7 AS DOUBLE) * 100.0 / CAST(t.n AS DOUBLE) END + CASE WHEN t.n = 0 THEN 0.0 ELSE CAST(t.n8 AS DOUBLE) * 100.0 / CAST(t.n AS DOUBLE) END) / 9.0
                      - CASE WHEN t.n = 0 THEN 0.0 ELSE CAST(t.n - d9.n AS DOUBLE) * 100.0 / CAST(t.n AS DOUBLE) END) AS initial_quality_score,
             t.n - d10.n AS duplicates_removed
      FROM t, d9, d10)
SELECT DATE '2024-03-31' AS processing_date, initial_records, s.records AS final_records,
       initial_records - s.records AS records_removed, initial_quality_score, s.score AS final_quality_score,
       s.score - initial_quality_score AS quality_improvement, duplicates_removed, true AS pii_masked,
       TIMESTAMPTZ '2024-04-01 02:00:00+00' AS processing_timestamp
FROM i, s
