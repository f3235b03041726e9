-- Pseudonym of each cleaned e-mail from its SHA-256.
SELECT id, CASE WHEN regexp_full_match(regexp_replace(lower(email), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x{85}]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x{85}]+$', '', 'g'), '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}') THEN regexp_replace(lower(email), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x{85}]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x{85}]+$', '', 'g') END AS email_cleaned, 'user_' || substr(sha256(CASE WHEN regexp_full_match(regexp_replace(lower(email), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x{85}]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x{85}]+$', '', 'g'), '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}') THEN regexp_replace(lower(email), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x{85}]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x{85}]+$', '', 'g') END), 1, 8) || '@masked.com' AS email_hash FROM raw_orders
