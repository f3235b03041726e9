-- Raw phone with its middle hidden.
SELECT id, phone, CASE WHEN phone IS NULL THEN NULL WHEN length(phone) >= 7 THEN substr(phone, 1, 3) || '***' || right(phone, 4) ELSE '***-***-****' END AS phone_masked FROM raw_orders
