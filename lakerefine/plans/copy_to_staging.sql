-- The staged copy of landing day 2024-03-31.
SELECT id, customer_name, email, phone, address, order_date, order_amount, product_category, processing_timestamp, landing_date FROM raw_orders WHERE landing_date = DATE '2024-03-31'
