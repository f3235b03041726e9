-- Raw rows passing the four business rules.
SELECT * FROM raw_orders WHERE CASE WHEN regexp_full_match(order_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(order_amount AS DECIMAL(10,2)) END > 0 AND CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END IS NOT NULL AND trim(upper(customer_name), ' ') IS NOT NULL AND length(trim(upper(customer_name), ' ')) >= 2
