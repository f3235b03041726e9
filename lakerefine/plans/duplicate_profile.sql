-- Whole-row repetition in the raw feed.
SELECT t.n AS total_records, t.n - d.n AS duplicate_count,
       CASE WHEN t.n = 0 THEN 0.0 ELSE CAST(t.n - d.n AS DOUBLE) * 100.0 / CAST(t.n AS DOUBLE) END AS duplicate_percentage
FROM (SELECT count(*) AS n FROM raw_orders) t, (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM raw_orders) x) d
