-- Per landing day: rows, rows with a valid order date, rows more than a month late, and the largest lateness.
WITH r AS (SELECT landing_date, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS od FROM raw_orders)
SELECT landing_date, count(*) AS rows, count(od) AS dated_rows,
       count(*) FILTER (WHERE od < landing_date - INTERVAL 1 MONTH) AS late_rows,
       max(datediff('day', od, landing_date)) AS max_lateness_days
FROM r GROUP BY landing_date
