-- Quality scores reported by the last day's quality notebook runs, newest first.
WITH r AS (
  SELECT ts, notebook_name, status,
         CASE WHEN json_valid(output) THEN json_extract_string(output, '$.quality_score') END AS qs
  FROM notebook_runs
  WHERE ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
    AND contains(lower(notebook_name), 'data-quality'))
SELECT ts, notebook_name, TRY_CAST(qs AS DOUBLE) AS quality_score, status
FROM r WHERE qs IS NOT NULL AND qs <> ''
ORDER BY ts DESC
