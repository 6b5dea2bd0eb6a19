-- uses: batch_attempts
SELECT launch_id, batch, started_at, ended_at, exit_code, seconds
FROM batch_attempts
WHERE started_at <= ended_at
