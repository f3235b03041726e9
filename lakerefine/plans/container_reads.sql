-- Read operations and bytes read per container over the last day.
SELECT container_name, count(*) AS read_operations,
       sum(CASE WHEN regexp_full_match(response_body_size, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(response_body_size AS DOUBLE) END) AS data_read
FROM storage_logs
WHERE ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  AND provider = 'MICROSOFT.STORAGE' AND category = 'StorageRead'
GROUP BY container_name
ORDER BY data_read DESC NULLS LAST, container_name NULLS FIRST
