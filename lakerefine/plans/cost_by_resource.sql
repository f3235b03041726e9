-- Exact total and mean cost per resource in ETL groups over the last thirty days.
SELECT resource_name, CAST(sum(cost) AS DECIMAL(22,2)) AS total_cost, avg(cost)::DOUBLE AS avg_cost
FROM cost_records
WHERE ts > TIMESTAMPTZ '2024-03-02 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  AND contains(lower(resource_group), 'etl')
GROUP BY resource_name
ORDER BY total_cost DESC, resource_name
