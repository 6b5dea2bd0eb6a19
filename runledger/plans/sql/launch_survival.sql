WITH observed AS (
    SELECT launch_id, min(event_time) FILTER (kind = 'start') AS started_at,
           min(event_time) FILTER (kind IN ('setup_exit', 'batch_exit') AND exit_code <> 0) AS failed_at,
           coalesce(failed_at, max(event_time)) AS last_at
    FROM run_events
    GROUP BY launch_id
), hourly AS (
    SELECT coalesce(site, 'unknown') AS site,
           (epoch_us(last_at) - epoch_us(started_at)) // 3600000000 + 1 AS hour,
           count(*) AS ended, count(failed_at) AS failures
    FROM observed
    JOIN launches USING (launch_id)
    WHERE started_at <= last_at
    GROUP BY ALL
), risks AS (
    SELECT site, hour, (sum(ended) OVER (PARTITION BY site ORDER BY hour DESC))::BIGINT AS at_risk, failures
    FROM hourly
)
SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY site ORDER BY hour) AS survival
FROM risks
