-- Plain decimals rounded half away from zero to decimal(10,2), else null.
SELECT id, order_amount, CASE WHEN regexp_full_match(order_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(order_amount AS DECIMAL(10,2)) END AS order_amount_decimal FROM raw_orders
