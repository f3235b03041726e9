-- Four operating targets over the last week.
WITH r AS (
  SELECT count(*) AS t,
         count(*) FILTER (WHERE status = 'Succeeded') AS s,
         count(*) FILTER (WHERE status = 'Failed') AS f,
         avg(duration_ms) FILTER (WHERE status = 'Succeeded') AS d
  FROM pipeline_runs
  WHERE ts > TIMESTAMPTZ '2024-03-25 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'),
q AS (
  SELECT avg(TRY_CAST(qs AS DOUBLE)) AS q FROM (
    SELECT CASE WHEN json_valid(output) THEN json_extract_string(output, '$.quality_score') END AS qs
    FROM notebook_runs
    WHERE ts > TIMESTAMPTZ '2024-03-25 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
      AND contains(lower(notebook_name), 'data-quality')) x
  WHERE qs IS NOT NULL AND qs <> ''),
k AS (
  SELECT 'run_success_rate' AS kpi, CASE WHEN t > 0 THEN s * 100.0 / t END AS observed, 99.0 AS target, '>' AS comparison FROM r
  UNION ALL SELECT 'quality_score', q, 95.0, '>' FROM q
  UNION ALL SELECT 'mean_duration_minutes', d / 60000.0, 60.0, '<' FROM r
  UNION ALL SELECT 'error_rate', CASE WHEN t > 0 THEN f * 100.0 / t END, 1.0, '<' FROM r)
SELECT kpi, CAST(observed AS DOUBLE) AS observed, CAST(target AS DOUBLE) AS target, comparison,
       coalesce(CASE WHEN comparison = '>' THEN observed > target ELSE observed < target END, false) AS met
FROM k
