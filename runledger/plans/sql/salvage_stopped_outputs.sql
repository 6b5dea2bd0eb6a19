-- uses: latest_rows, catalog_new_outputs, batch_attempts, accepted_launches, launch_states
-- uses: incomplete_run_folders
WITH unclaimed AS (
    SELECT root, path, min(modified_at) AS written_at
    FROM latest_rows
    WHERE NOT ends_with(name, 'logs') AND path NOT IN (SELECT path FROM catalog_new_outputs)
      AND path NOT IN (SELECT root || '/' || name FROM incomplete_run_folders)
    GROUP BY root, path
    HAVING bool_or(NOT is_dir AND rel_path LIKE '%/%')
), credited AS (
    SELECT *
    FROM batch_attempts
    JOIN accepted_launches USING (launch_id)
    JOIN launch_states USING (launch_id)
    JOIN unclaimed ON root = model_path || '/output'
        AND written_at BETWEEN started_at AND coalesce(ended_at, until)
    QUALIFY count(*) OVER (PARTITION BY path) = 1
)
SELECT scenario, launch_id, batch,
       TRY_CAST(starting_seed + (batch::HUGEINT - 1) * runs_per_batch AS BIGINT) AS batch_seed,
       path, written_at
FROM credited
WHERE outcome = 'succeeded' AND state IN ('failed', 'killed')
