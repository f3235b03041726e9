-- Host counter samples in the time of each run that ended, per run and counter.
WITH r AS (SELECT run_id, min(pipeline_name) AS pipeline_name,
                  min(least(ts, ts - to_milliseconds(duration_ms))) AS started_at,
                  max(ts) FILTER (status IN ('Succeeded', 'Failed', 'Cancelled')) AS ended_at
           FROM pipeline_runs GROUP BY run_id),
c AS (SELECT unnest(['% Processor Time', 'Available MBytes', 'Disk Read Bytes/sec', 'Disk Write Bytes/sec']) AS counter_name)
SELECT run_id, pipeline_name, started_at, ended_at, c.counter_name, count(DISTINCT computer) AS host_count,
       count(counter_value) AS sample_count, avg(counter_value) AS avg_value, min(counter_value) AS min_value,
       max(counter_value) AS max_value
FROM r CROSS JOIN c LEFT JOIN host_counters h
     ON h.counter_name = c.counter_name AND counter_value IS NOT NULL AND h.ts >= started_at AND h.ts <= ended_at
WHERE ended_at IS NOT NULL GROUP BY ALL
