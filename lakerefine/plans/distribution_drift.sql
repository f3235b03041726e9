-- Largest difference of cumulative shares between each week and the one before, per column of the raw feed.
WITH r AS (SELECT date_trunc('week', landing_date)::DATE AS week, landing_date, customer_name, email, phone, address,
       CASE WHEN regexp_full_match(order_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(order_amount AS DECIMAL(10,2)) END AS amount,
       CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS ordered,
       trim(upper(product_category), ' ') AS category FROM raw_orders),
v AS (SELECT week, 'order_amount' AS column_name, amount::DOUBLE AS number, NULL AS text FROM r
      UNION ALL SELECT week, 'order_date', landing_date - ordered, NULL FROM r
      UNION ALL SELECT week, 'customer_name', length(customer_name), NULL FROM r
      UNION ALL SELECT week, 'email', length(email), NULL FROM r
      UNION ALL SELECT week, 'phone', length(phone), NULL FROM r
      UNION ALL SELECT week, 'address', length(address), NULL FROM r
      UNION ALL SELECT week, 'product_category', NULL, category FROM r),
s AS (SELECT week, count(*) AS n FROM r GROUP BY 1),
p AS (SELECT a.week AS week_start, a.n, b.n AS m FROM s a JOIN s b ON a.week = b.week + 7),
d AS (SELECT week_start, column_name, number, text, n, m,
             count(*) FILTER (week = week_start) / n - count(*) FILTER (week < week_start) / m AS step
      FROM v JOIN p ON week = week_start OR week = week_start - 7 GROUP BY week_start, column_name, number, text, n, m),
c AS (SELECT *, sum(step) OVER (PARTITION BY week_start, column_name ORDER BY number NULLS FIRST, text NULLS FIRST) AS apart FROM d)
SELECT week_start, column_name, max(abs(apart)) AS distance,
       max(abs(apart)) >= 0.1 AND max(abs(apart)) > 1.95 * sqrt((any_value(n) + any_value(m)) / (any_value(n) * any_value(m))) AS drifted
FROM c GROUP BY week_start, column_name
