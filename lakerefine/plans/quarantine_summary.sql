-- Rows failing each business rule per landing day.
WITH r AS (SELECT landing_date, coalesce(CASE WHEN regexp_full_match(order_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(order_amount AS DECIMAL(10,2)) END > 0, false) AS r1, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END IS NOT NULL AS r2,
       trim(upper(customer_name), ' ') IS NOT NULL AS r3, coalesce(length(trim(upper(customer_name), ' ')) >= 2, false) AS r4 FROM raw_orders),
f AS (SELECT landing_date, 'amount_positive' AS rule FROM r WHERE NOT r1
      UNION ALL SELECT landing_date, 'date_valid' FROM r WHERE NOT r2
      UNION ALL SELECT landing_date, 'name_present' FROM r WHERE NOT r3
      UNION ALL SELECT landing_date, 'name_length' FROM r WHERE NOT r4)
SELECT landing_date, rule, count(*) AS failed_rows FROM f GROUP BY landing_date, rule
