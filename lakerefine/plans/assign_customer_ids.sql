-- Gap-free customer ids over distinct raw rows.
WITH d AS (SELECT DISTINCT * FROM raw_orders),
c AS (SELECT *, trim(upper(customer_name), ' ') AS name_std, customer_name AS raw_name, 'user_' || substr(sha256(CASE WHEN regexp_full_match(regexp_replace(lower(email), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x{85}]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x{85}]+$', '', 'g'), '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}') THEN regexp_replace(lower(email), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x{85}]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x{85}]+$', '', 'g') END), 1, 8) || '@masked.com' AS email_hash FROM d)
SELECT id, name_std AS customer_name_standardized, email_hash,
       printf('CUST_%06d', row_number() OVER (ORDER BY name_std ASC NULLS FIRST, email_hash ASC NULLS FIRST, id ASC NULLS FIRST, processing_timestamp ASC NULLS FIRST, landing_date ASC NULLS FIRST, order_amount ASC NULLS FIRST, order_date ASC NULLS FIRST, email ASC NULLS FIRST, phone ASC NULLS FIRST, address ASC NULLS FIRST, product_category ASC NULLS FIRST, raw_name ASC NULLS FIRST)) AS customer_id
FROM c
