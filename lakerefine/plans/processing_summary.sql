-- Hourly records processed by successful runs joined to transformation notebook outputs.
WITH l AS (
  SELECT run_id, ts FROM pipeline_runs
  WHERE ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
    AND status = 'Succeeded'),
r AS (
  SELECT run_id, CASE WHEN json_valid(output) THEN json_extract_string(output, '$.final_records') END AS fr
  FROM notebook_runs
  WHERE ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
    AND contains(lower(notebook_name), 'data-transformation'))
SELECT time_bucket(INTERVAL '1 hour', l.ts) AS hour, count(*) AS total_runs,
       sum(TRY_CAST(r.fr AS DOUBLE)) AS total_records, avg(TRY_CAST(r.fr AS DOUBLE)) AS avg_records
FROM l JOIN r ON l.run_id = r.run_id
WHERE r.fr IS NOT NULL AND r.fr <> ''
GROUP BY 1
