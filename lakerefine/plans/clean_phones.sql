-- Ten-digit phones formatted (AAA) BBB-CCCC, or null.
SELECT id, phone, '(' || substr(CASE WHEN length(regexp_replace(phone, '[^\p{Nd}]', '', 'g')) = 10 THEN regexp_replace(phone, '[^\p{Nd}]', '', 'g') WHEN length(regexp_replace(phone, '[^\p{Nd}]', '', 'g')) = 11 AND starts_with(regexp_replace(phone, '[^\p{Nd}]', '', 'g'), '1') THEN substr(regexp_replace(phone, '[^\p{Nd}]', '', 'g'), 2, 10) END, 1, 3) || ') ' || substr(CASE WHEN length(regexp_replace(phone, '[^\p{Nd}]', '', 'g')) = 10 THEN regexp_replace(phone, '[^\p{Nd}]', '', 'g') WHEN length(regexp_replace(phone, '[^\p{Nd}]', '', 'g')) = 11 AND starts_with(regexp_replace(phone, '[^\p{Nd}]', '', 'g'), '1') THEN substr(regexp_replace(phone, '[^\p{Nd}]', '', 'g'), 2, 10) END, 4, 3) || '-' || substr(CASE WHEN length(regexp_replace(phone, '[^\p{Nd}]', '', 'g')) = 10 THEN regexp_replace(phone, '[^\p{Nd}]', '', 'g') WHEN length(regexp_replace(phone, '[^\p{Nd}]', '', 'g')) = 11 AND starts_with(regexp_replace(phone, '[^\p{Nd}]', '', 'g'), '1') THEN substr(regexp_replace(phone, '[^\p{Nd}]', '', 'g'), 2, 10) END, 7, 4) AS phone_cleaned FROM raw_orders
