-- Success rate per pipeline plus the mean reported data quality, over the last day.
WITH p AS (
  SELECT pipeline_name,
         ((20000 * count(*) FILTER (WHERE status = 'Succeeded') + count(*)) // (2 * count(*))) / 100.0 AS overall_health
  FROM pipeline_runs
  WHERE ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  GROUP BY pipeline_name),
q AS (
  SELECT CASE WHEN json_valid(output) THEN json_extract_string(output, '$.quality_score') END AS qs
  FROM notebook_runs
  WHERE ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
    AND contains(lower(notebook_name), 'data-quality'))
SELECT pipeline_name, overall_health FROM p
UNION ALL
SELECT 'Data Quality', avg(TRY_CAST(qs AS DOUBLE)) FROM q WHERE qs IS NOT NULL AND qs <> ''
ORDER BY overall_health DESC NULLS LAST, pipeline_name
