-- uses: entry_rows, catalog_new_outputs, batch_attempts, plan_batches
WITH written AS (
    SELECT scenario, launch_id, path, min(modified_at) AS written_at
    FROM catalog_new_outputs
    JOIN entry_rows USING (scenario, launch_id, path)
    WHERE phase = 'after'
    GROUP BY ALL
), traced AS (
    SELECT *,
           (SELECT max(batch) FROM batch_attempts a
            WHERE a.launch_id = w.launch_id AND written_at BETWEEN started_at AND ended_at) AS batch
    FROM written w
)
SELECT traced.*, batch_seed FROM traced LEFT JOIN plan_batches USING (launch_id, batch)
