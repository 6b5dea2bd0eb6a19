-- uses: parse_console_logs, batch_attempts
WITH reported AS (
    SELECT launch_id, bool_or(kind = 'finish') AS finished FROM run_events GROUP BY launch_id
), reached AS (
    SELECT launch_id, max(batch) AS reported_batch FROM batch_attempts GROUP BY launch_id
)
SELECT launch_id,
       CASE WHEN finished_local IS NOT NULL AND NOT coalesce(finished, false) THEN 'finish_not_reported'
            WHEN started_local IS NOT NULL AND reported.launch_id IS NULL THEN 'no_reports'
            WHEN logs.launch_id IS NULL THEN 'no_log'
            WHEN finished AND finished_local IS NULL THEN 'finish_not_printed'
            WHEN last_batch IS DISTINCT FROM reported_batch THEN 'progress_differs' END AS finding,
       last_batch AS printed_batch, reported_batch
FROM parse_console_logs logs
FULL JOIN reported USING (launch_id)
LEFT JOIN reached USING (launch_id)
WHERE finding IS NOT NULL
