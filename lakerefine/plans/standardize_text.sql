-- Upper-cased, space-trimmed customer name and product category.
SELECT id, trim(upper(customer_name), ' ') AS customer_name, trim(upper(product_category), ' ') AS product_category FROM raw_orders
