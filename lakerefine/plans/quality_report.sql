-- The validation report of the curated view of the serving table, checks nested in order.
WITH n AS (SELECT count(*) AS rows FROM serving_orders),
u AS (SELECT c, coalesce(sum(k) FILTER (WHERE k > 1), 0) AS bad FROM (
        SELECT 'id' AS c, id AS v, count(*) AS k FROM serving_orders WHERE id IS NOT NULL GROUP BY id
        UNION ALL SELECT 'customer_id', customer_id, count(*) FROM serving_orders WHERE customer_id IS NOT NULL GROUP BY customer_id) g
      GROUP BY c),
checks AS (
  SELECT 1 AS check_no, 'expect_columns' AS expectation_type, CAST(NULL AS VARCHAR) AS "column", 0 AS unexpected_count FROM n
  UNION ALL SELECT 2, 'expect_not_null', 'id', (SELECT count(*) - count(id) FROM serving_orders) FROM n UNION ALL SELECT 3, 'expect_not_null', 'customer_id', (SELECT count(*) - count(customer_id) FROM serving_orders) FROM n UNION ALL SELECT 4, 'expect_not_null', 'customer_name', (SELECT count(*) - count(customer_name) FROM serving_orders) FROM n UNION ALL SELECT 5, 'expect_not_null', 'order_date', (SELECT count(*) - count(order_date) FROM serving_orders) FROM n UNION ALL SELECT 6, 'expect_not_null', 'order_amount_usd', (SELECT count(*) - count(order_amount_usd) FROM serving_orders) FROM n 
  UNION ALL SELECT 7, 'expect_type', 'order_amount_usd', 0 FROM n
  UNION ALL SELECT 8, 'expect_type', 'data_quality_score', 0 FROM n
  UNION ALL SELECT 9, 'expect_between', 'order_amount_usd', (SELECT count(*) FILTER (WHERE order_amount_usd IS NOT NULL AND NOT (order_amount_usd BETWEEN 0.01 AND 1000000)) FROM serving_orders) FROM n
  UNION ALL SELECT 10, 'expect_between', 'data_quality_score', (SELECT count(*) FILTER (WHERE data_quality_score IS NOT NULL AND NOT (data_quality_score BETWEEN 0 AND 100)) FROM serving_orders) FROM n
  UNION ALL SELECT 11, 'expect_regex', 'customer_id', (SELECT count(*) FILTER (WHERE customer_id IS NOT NULL AND NOT regexp_full_match(customer_id, 'CUST_[0-9]{6,}')) FROM serving_orders) FROM n UNION ALL SELECT 12, 'expect_regex', 'email_hash', (SELECT count(*) FILTER (WHERE email_hash IS NOT NULL AND NOT regexp_full_match(email_hash, 'user_[a-f0-9]{8}@masked\.com')) FROM serving_orders) FROM n UNION ALL SELECT 13, 'expect_regex', 'phone_masked', (SELECT count(*) FILTER (WHERE phone_masked IS NOT NULL AND NOT regexp_full_match(phone_masked, '([0-9]{3}\*{3}[0-9]{4}|\*{3}-\*{3}-\*{4})')) FROM serving_orders) FROM n 
  UNION ALL SELECT 14, 'expect_unique', 'id', (SELECT bad FROM u WHERE c = 'id') FROM n
  UNION ALL SELECT 15, 'expect_unique', 'customer_id', (SELECT bad FROM u WHERE c = 'customer_id') FROM n
  UNION ALL SELECT 16, 'expect_in_set', 'pii_masked', (SELECT count(*) FILTER (WHERE pii_masked IS NOT NULL AND pii_masked <> true) FROM serving_orders) FROM n),
r AS (SELECT CAST(check_no AS INTEGER) AS check_no, expectation_type, "column",
             coalesce(unexpected_count, 0) = 0 AS success, (SELECT rows FROM n) AS element_count,
             CAST(coalesce(unexpected_count, 0) AS BIGINT) AS unexpected_count
      FROM checks),
s AS (SELECT count(*) AS total_checks, count(*) FILTER (WHERE success) AS successful_checks,
             CAST(count(*) FILTER (WHERE success) AS DOUBLE) * 100.0 / count(*) AS success_rate,
             list(struct_pack(check_no := check_no, expectation_type := expectation_type, "column" := "column",
                              success := success, element_count := element_count,
                              unexpected_count := unexpected_count) ORDER BY check_no) AS checks
      FROM r)
SELECT TIMESTAMPTZ '2024-04-01 00:00:00+00' AS validation_timestamp, (SELECT rows FROM n) AS total_records,
       12 AS total_columns, total_checks, successful_checks, total_checks - successful_checks AS failed_checks,
       success_rate, success_rate >= 95.0 AS passed, success_rate AS quality_score, checks
FROM s
