-- Orders, revenue and customers per day and month and product category, each order once.
WITH o AS (SELECT * FROM serving_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY processing_date DESC) = 1),
p AS (SELECT 'day' AS grain, order_date AS period_start, * FROM o
      UNION ALL SELECT 'month', CAST(date_trunc('month', order_date) AS DATE), * FROM o)
SELECT grain, period_start, product_category_standardized, count(*) AS order_count, sum(order_amount_usd) AS revenue,
       count(DISTINCT email_hash) AS customer_count
FROM p GROUP BY ALL
