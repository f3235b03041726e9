-- Serving table after the daily publish of landing day 2024-03-31: the day's curated rows replace and
-- extend the serving rows of that processing date only when the score is at least 85 and at least 95% of
-- the sixteen checks pass on them; otherwise the serving table is unchanged.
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
cur AS (SELECT id, printf('CUST_%06d', rn) AS customer_id, customer_name, email_hash, phone_masked, address_normalized,
               order_date_parsed AS order_date, order_amount_decimal AS order_amount_usd, product_category_standardized,
               TIMESTAMPTZ '2024-04-01 02:00:00+00' AS processing_timestamp, s.score AS data_quality_score,
               true AS pii_masked
        FROM n, s),
bad AS (SELECT
          CAST(count(*) FILTER (WHERE id IS NULL) > 0 AS INTEGER)
        + CAST(count(*) FILTER (WHERE customer_id IS NULL) > 0 AS INTEGER)
        + CAST(count(*) FILTER (WHERE customer_name IS NULL) > 0 AS INTEGER)
        + CAST(count(*) FILTER (WHERE order_date IS NULL) > 0 AS INTEGER)
        + CAST(count(*) FILTER (WHERE order_amount_usd IS NULL) > 0 AS INTEGER)
        + CAST(count(*) FILTER (WHERE order_amount_usd IS NOT NULL AND NOT (order_amount_usd BETWEEN 0.01 AND 1000000)) > 0 AS INTEGER)
        + CAST(count(*) FILTER (WHERE data_quality_score IS NOT NULL AND NOT (data_quality_score BETWEEN 0 AND 100)) > 0 AS INTEGER)
        + CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND NOT regexp_full_match(customer_id, 'CUST_[0-9]{6,}')) > 0 AS INTEGER)
        + CAST(count(*) FILTER (WHERE email_hash IS NOT NULL AND NOT regexp_full_match(email_hash, 'user_[a-f0-9]{8}@masked\.com')) > 0 AS INTEGER)
        + CAST(count(*) FILTER (WHERE phone_masked IS NOT NULL AND NOT regexp_full_match(phone_masked, '([0-9]{3}\*{3}[0-9]{4}|\*{3}-\*{3}-\*{4})')) > 0 AS INTEGER)
        + CAST(count(*) FILTER (WHERE pii_masked IS NOT NULL AND pii_masked <> true) > 0 AS INTEGER)
        + CAST(count(id) > count(DISTINCT id) AS INTEGER)
        + CAST(count(customer_id) > count(DISTINCT customer_id) AS INTEGER) AS failed
        FROM cur),
gate AS (SELECT s.score >= 85.0 AND (16 - bad.failed) * 100.0 / 16 >= 95.0 AS ok FROM s, bad)
SELECT t.id, t.processing_date, t.customer_id, t.customer_name, t.email_hash, t.phone_masked, t.address_normalized, t.order_date, t.order_amount_usd, t.product_category_standardized, t.processing_timestamp, t.data_quality_score, t.pii_masked
FROM serving_orders t
WHERE NOT ((SELECT ok FROM gate) AND t.processing_date = DATE '2024-03-31'
           AND EXISTS (SELECT 1 FROM cur c WHERE c.id = t.id))
UNION ALL
SELECT c.id, DATE '2024-03-31' AS processing_date, c.customer_id, c.customer_name, c.email_hash, c.phone_masked, c.address_normalized, c.order_date, c.order_amount_usd, c.product_category_standardized, c.processing_timestamp, c.data_quality_score, c.pii_masked
FROM cur c WHERE (SELECT ok FROM gate)
