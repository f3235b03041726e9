-- Orders with a rejected delivery: since when, why, and whether a later delivery was accepted.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(order_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(order_amount AS DECIMAL(10,2)) END AS amount, coalesce(amount > 0, false) AS r1,
       CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END IS NOT NULL AS r2,
       customer_name IS NOT NULL AS r3, coalesce(length(trim(upper(customer_name), ' ')) >= 2, false) AS r4 FROM raw_orders),
v AS (SELECT *, r1 AND r2 AND r3 AND r4 AS ok FROM r),
q AS (SELECT id, min(landing_date) AS first_rejected, max(landing_date) AS last_rejected,
             count(DISTINCT landing_date) AS rejected_days FROM v WHERE NOT ok GROUP BY id),
w AS (SELECT v.id, bool_or(NOT r1) AS f1, bool_or(NOT r2) AS f2, bool_or(NOT r3) AS f3, bool_or(NOT r4) AS f4
      FROM v JOIN q ON v.id = q.id AND v.landing_date = q.last_rejected WHERE NOT ok GROUP BY v.id),
a AS (SELECT v.id, min(landing_date) AS resolved_on FROM v JOIN q ON v.id = q.id AND v.landing_date >= q.last_rejected
      WHERE ok GROUP BY v.id)
SELECT q.id, CASE WHEN resolved_on IS NULL THEN 'open' ELSE 'resolved' END AS status, first_rejected, last_rejected,
       rejected_days, list_filter([CASE WHEN f1 THEN 'amount_positive' END, CASE WHEN f2 THEN 'date_valid' END,
       CASE WHEN f3 THEN 'name_present' END, CASE WHEN f4 THEN 'name_length' END], lambda x: x IS NOT NULL) AS failed_rules,
       resolved_on
FROM q JOIN w ON q.id = w.id LEFT JOIN a ON q.id = a.id
