-- Lower-cased, stripped, well-formed e-mails or null.
SELECT id, email, CASE WHEN regexp_full_match(regexp_replace(lower(email), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x{85}]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x{85}]+$', '', 'g'), '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}') THEN regexp_replace(lower(email), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x{85}]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x{85}]+$', '', 'g') END AS email_cleaned FROM raw_orders
