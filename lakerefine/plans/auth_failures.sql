-- Failed sign-ins against ETL resource groups over the last day, newest first.
SELECT ts, user_principal, app_name, ip_address, result_type, result_description
FROM signin_logs
WHERE ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  AND result_type IS DISTINCT FROM '0'
  AND contains(lower(resource_group), 'etl')
ORDER BY ts DESC
