-- Each distinct raw row once.
SELECT DISTINCT * FROM raw_orders
