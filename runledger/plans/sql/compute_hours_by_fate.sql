-- uses: batch_attempts, current_launches, launch_states
WITH marked AS (
    SELECT *, state IN ('killed', 'running') AND outcome = 'no_exit'
              AND batch = max(batch) OVER (PARTITION BY launch_id) AS is_open
    FROM batch_attempts
    JOIN launch_states USING (launch_id)
), spent AS (
    SELECT scenario,
           CASE WHEN is_open THEN (epoch_us(until) - epoch_us(started_at)) / 1e6 ELSE seconds END AS seconds,
           CASE WHEN launch_id IN (SELECT launch_id FROM current_launches) THEN 'published'
                WHEN state = 'finished' THEN 'superseded'
                WHEN state = 'running' THEN 'running'
                WHEN outcome = 'succeeded' THEN 'stranded'
                WHEN outcome = 'failed' THEN 'failed'
                WHEN is_open THEN 'killed'
                ELSE 'unknown' END AS fate
    FROM marked
    JOIN launches USING (launch_id)
    WHERE scenario <> ''
)
SELECT scenario, fate, count(*) AS batch_count, count(*) - count(seconds) AS untimed_batches,
       coalesce(sum(seconds), 0) / 3600 AS batch_hours
FROM spent
GROUP BY ALL
