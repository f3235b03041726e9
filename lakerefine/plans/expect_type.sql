-- Declared types of the curated amount and score columns versus their stored types.
WITH t AS (SELECT column_name, lower(data_type) AS observed_type
           FROM duckdb_columns() WHERE table_name = 'serving_orders')
SELECT e."column", e.expected_type, t.observed_type, coalesce(t.observed_type = e.expected_type, false) AS success
FROM (VALUES ('order_amount_usd', 'decimal(10,2)'), ('data_quality_score', 'double')) e("column", expected_type)
LEFT JOIN t ON t.column_name = e."column"
