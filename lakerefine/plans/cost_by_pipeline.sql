-- Daily cost of the ETL resource groups, split over pipelines by their run time on the day.
WITH r AS (SELECT run_id, min(pipeline_name) AS pipeline_name,
                  min(least(ts, ts - to_milliseconds(duration_ms))) AS started_at,
                  max(ts) FILTER (status IN ('Succeeded', 'Failed', 'Cancelled')) AS ended_at
           FROM pipeline_runs GROUP BY run_id),
d AS (SELECT ts::DATE AS usage_date, sum(cost)::DOUBLE AS cost FROM cost_records
      WHERE contains(lower(resource_group), 'etl') GROUP BY 1),
t AS (SELECT usage_date, pipeline_name, run_id,
             epoch_us(least(ended_at, (usage_date + 1)::TIMESTAMPTZ)) - epoch_us(greatest(started_at, usage_date::TIMESTAMPTZ)) AS us
      FROM d JOIN r ON ended_at IS NOT NULL AND started_at < (usage_date + 1)::TIMESTAMPTZ AND ended_at > usage_date::TIMESTAMPTZ),
p AS (SELECT usage_date, pipeline_name, count(*) AS n, sum(us) AS us FROM t WHERE us > 0 GROUP BY ALL)
SELECT d.usage_date, pipeline_name, coalesce(n, 0) AS run_count, coalesce(us / 1e6, 0) AS run_seconds,
       cost * coalesce(us / sum(us) OVER (PARTITION BY d.usage_date), 1) AS allocated_cost
FROM d LEFT JOIN p USING (usage_date)
