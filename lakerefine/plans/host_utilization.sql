-- Hourly mean of four host counters per computer over the last day.
SELECT time_bucket(INTERVAL '1 hour', ts) AS hour, counter_name, computer, avg(counter_value) AS avg_value
FROM host_counters
WHERE ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  AND counter_name IN ('% Processor Time', 'Available MBytes', 'Disk Read Bytes/sec', 'Disk Write Bytes/sec')
GROUP BY 1, 2, 3
