-- Declared curated column names versus the stored serving table's names, in order.
WITH o AS (SELECT list(column_name ORDER BY column_index) AS observed
           FROM duckdb_columns() WHERE table_name = 'serving_orders')
SELECT ['id', 'customer_id', 'customer_name', 'email_hash', 'phone_masked', 'address_normalized',
        'order_date', 'order_amount_usd', 'product_category_standardized', 'processing_timestamp',
        'data_quality_score', 'pii_masked'] AS expected,
       observed,
       observed = ['id', 'customer_id', 'customer_name', 'email_hash', 'phone_masked', 'address_normalized',
                   'order_date', 'order_amount_usd', 'product_category_standardized', 'processing_timestamp',
                   'data_quality_score', 'pii_masked'] AS success
FROM o
