-- Raw rows failing a business rule, with the failed rule names in order.
WITH r AS (SELECT *, coalesce(CASE WHEN regexp_full_match(order_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(order_amount AS DECIMAL(10,2)) END > 0, false) AS r1, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END IS NOT NULL AS r2,
       trim(upper(customer_name), ' ') IS NOT NULL AS r3, coalesce(length(trim(upper(customer_name), ' ')) >= 2, false) AS r4 FROM raw_orders)
SELECT id, customer_name, email, phone, address, order_date, order_amount, product_category, processing_timestamp, landing_date,
       list_filter([CASE WHEN NOT r1 THEN 'amount_positive' END, CASE WHEN NOT r2 THEN 'date_valid' END,
                    CASE WHEN NOT r3 THEN 'name_present' END, CASE WHEN NOT r4 THEN 'name_length' END], lambda x: x IS NOT NULL) AS failed_rules
FROM r WHERE NOT (r1 AND r2 AND r3 AND r4)
