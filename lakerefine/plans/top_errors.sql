-- The ten most frequent error messages of failed runs over the last week.
WITH m AS (
  SELECT CASE WHEN json_valid(error) THEN coalesce(json_extract_string(error, '$.message'), '') ELSE '' END AS error_message
  FROM pipeline_runs
  WHERE ts > TIMESTAMPTZ '2024-03-25 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
    AND status = 'Failed')
SELECT error_message, count(*) AS error_count
FROM m WHERE error_message <> ''
GROUP BY error_message
ORDER BY error_count DESC, error_message
LIMIT 10
