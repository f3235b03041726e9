-- Daily counts of failed runs by error type over the last week.
WITH m AS (
  SELECT time_bucket(INTERVAL '1 day', ts) AS day,
         regexp_extract(CASE WHEN json_valid(error) THEN coalesce(json_extract_string(error, '$.message'), '') ELSE '' END,
                        '([A-Za-z]+Error)', 1) AS error_type
  FROM pipeline_runs
  WHERE ts > TIMESTAMPTZ '2024-03-25 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
    AND status = 'Failed')
SELECT day, error_type, count(*) AS error_count
FROM m WHERE error_type <> ''
GROUP BY day, error_type
