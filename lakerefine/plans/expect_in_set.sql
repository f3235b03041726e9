-- Every curated row flagged as masked.
SELECT 'pii_masked' AS "column", count(*) AS element_count,
       count(*) FILTER (WHERE pii_masked IS NOT NULL AND pii_masked <> true) AS unexpected_count,
       count(*) FILTER (WHERE pii_masked IS NOT NULL AND pii_masked <> true) = 0 AS success
FROM serving_orders
