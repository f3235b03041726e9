-- Format checks of customer ids, e-mail pseudonyms and masked phones.
SELECT 'customer_id' AS "column", count(*) AS element_count,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND NOT regexp_full_match(customer_id, 'CUST_[0-9]{6,}')) AS unexpected_count,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND NOT regexp_full_match(customer_id, 'CUST_[0-9]{6,}')) = 0 AS success
FROM serving_orders
UNION ALL
SELECT 'email_hash' AS "column", count(*) AS element_count,
       count(*) FILTER (WHERE email_hash IS NOT NULL AND NOT regexp_full_match(email_hash, 'user_[a-f0-9]{8}@masked\.com')) AS unexpected_count,
       count(*) FILTER (WHERE email_hash IS NOT NULL AND NOT regexp_full_match(email_hash, 'user_[a-f0-9]{8}@masked\.com')) = 0 AS success
FROM serving_orders
UNION ALL
SELECT 'phone_masked' AS "column", count(*) AS element_count,
       count(*) FILTER (WHERE phone_masked IS NOT NULL AND NOT regexp_full_match(phone_masked, '([0-9]{3}\*{3}[0-9]{4}|\*{3}-\*{3}-\*{4})')) AS unexpected_count,
       count(*) FILTER (WHERE phone_masked IS NOT NULL AND NOT regexp_full_match(phone_masked, '([0-9]{3}\*{3}[0-9]{4}|\*{3}-\*{3}-\*{4})')) = 0 AS success
FROM serving_orders
