-- Weekly share of landed rows that fail each business rule, and its change from the week before.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(order_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(order_amount AS DECIMAL(10,2)) END AS amount, coalesce(amount > 0, false) AS r1,
       CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END IS NOT NULL AS r2,
       customer_name IS NOT NULL AS r3, coalesce(length(trim(upper(customer_name), ' ')) >= 2, false) AS r4 FROM raw_orders),
w AS (SELECT CAST(date_trunc('week', landing_date) AS DATE) AS week_start, count(*) AS total_rows,
             count(*) FILTER (NOT r1) AS f1, count(*) FILTER (NOT r2) AS f2,
             count(*) FILTER (NOT r3) AS f3, count(*) FILTER (NOT r4) AS f4 FROM r GROUP BY 1),
u AS (SELECT week_start, 'amount_positive' AS rule, total_rows, f1 AS failed_rows FROM w
      UNION ALL SELECT week_start, 'date_valid', total_rows, f2 FROM w
      UNION ALL SELECT week_start, 'name_present', total_rows, f3 FROM w
      UNION ALL SELECT week_start, 'name_length', total_rows, f4 FROM w),
p AS (SELECT *, 100.0::DOUBLE * failed_rows / total_rows AS failed_percentage FROM u)
SELECT p.*, p.failed_percentage - b.failed_percentage AS change
FROM p LEFT JOIN p b ON b.rule = p.rule AND b.week_start = p.week_start - 7
