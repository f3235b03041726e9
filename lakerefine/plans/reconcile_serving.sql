-- Orders whose latest accepted delivery and latest loaded row disagree.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(order_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(order_amount AS DECIMAL(10,2)) END AS amount, coalesce(amount > 0, false) AS r1,
       CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END IS NOT NULL AS r2,
       customer_name IS NOT NULL AS r3, coalesce(length(trim(upper(customer_name), ' ')) >= 2, false) AS r4 FROM raw_orders),
s AS (SELECT id, landing_date, amount FROM r WHERE r1 AND r2 AND r3 AND r4
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY landing_date DESC, processing_timestamp DESC, amount DESC) = 1),
l AS (SELECT id, processing_date, order_amount_usd AS amount FROM serving_orders
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY processing_date DESC, order_amount_usd DESC) = 1)
SELECT coalesce(s.id, l.id) AS id,
       CASE WHEN l.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'unexpected' ELSE 'amount_differs' END AS issue,
       s.landing_date, s.amount AS source_amount, l.processing_date, l.amount AS loaded_amount,
       coalesce(s.amount, 0) - coalesce(l.amount, 0) AS difference
FROM s FULL JOIN l ON s.id = l.id WHERE s.amount IS DISTINCT FROM l.amount
