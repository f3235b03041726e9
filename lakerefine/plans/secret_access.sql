-- Secret-store audit events per operation and caller over the last day.
SELECT operation_name, caller_ip, count(*) AS access_count
FROM storage_logs
WHERE ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  AND provider = 'MICROSOFT.KEYVAULT' AND category = 'AuditEvent'
GROUP BY operation_name, caller_ip
ORDER BY access_count DESC, operation_name, caller_ip
