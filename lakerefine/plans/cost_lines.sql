-- Cost lines of the last thirty days (lower bound inclusive), largest first.
SELECT resource_group, resource_type, cost, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS usage_date
FROM cost_records
WHERE ts >= TIMESTAMPTZ '2024-03-02 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
ORDER BY cost DESC
