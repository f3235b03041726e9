-- Daily records written by transformation notebooks over the last week.
WITH r AS (
  SELECT ts, CASE WHEN json_valid(output) THEN json_extract_string(output, '$.final_records') END AS fr
  FROM notebook_runs
  WHERE ts > TIMESTAMPTZ '2024-03-25 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
    AND contains(lower(notebook_name), 'data-transformation'))
SELECT time_bucket(INTERVAL '1 day', ts) AS day,
       sum(TRY_CAST(fr AS DOUBLE)) AS total_records,
       avg(TRY_CAST(fr AS DOUBLE)) AS avg_records
FROM r WHERE fr IS NOT NULL AND fr <> ''
GROUP BY 1
