-- Every order's accepted version per landing day, valid until the day before its next one.
WITH r AS (SELECT id, landing_date, processing_timestamp, length(trim(upper(customer_name), ' ')) AS name_length,
       CASE WHEN regexp_full_match(order_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(order_amount AS DECIMAL(10,2)) END AS amount,
       CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS ordered,
       trim(upper(product_category), ' ') AS category FROM raw_orders),
v AS (SELECT * FROM r WHERE amount > 0 AND ordered IS NOT NULL AND name_length >= 2
      QUALIFY row_number() OVER (PARTITION BY id, landing_date ORDER BY processing_timestamp DESC, amount DESC, ordered DESC,
                                 category DESC NULLS LAST) = 1)
SELECT id, landing_date AS valid_from, lead(landing_date) OVER (PARTITION BY id ORDER BY landing_date) - 1 AS valid_to,
       ordered AS order_date, amount AS order_amount_usd, category AS product_category_standardized FROM v
