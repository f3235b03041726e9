-- One row per order id: the version from its latest landing day, ties broken by the other columns.
SELECT id, customer_name, email, phone, address, order_date, order_amount, product_category,
       processing_timestamp, landing_date, versions
FROM (
  SELECT *, count(*) OVER (PARTITION BY id) AS versions,
         row_number() OVER (PARTITION BY id ORDER BY landing_date DESC NULLS LAST, processing_timestamp DESC NULLS LAST,
                            order_amount DESC NULLS LAST, order_date DESC NULLS LAST, customer_name DESC NULLS LAST,
                            email DESC NULLS LAST, phone DESC NULLS LAST, address DESC NULLS LAST,
                            product_category DESC NULLS LAST) AS rn
  FROM raw_orders) r
WHERE rn = 1
