-- Strict yyyy-MM-dd dates, else null.
SELECT id, order_date, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS order_date_parsed FROM raw_orders
