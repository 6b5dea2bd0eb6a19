-- uses: plan_batches
SELECT launch_id, batch, scenario, batch_seed,
       first_value(launch_id) OVER w AS original_launch_id,
       first_value(batch) OVER w AS original_batch,
       row_number() OVER w - 1 AS repeat_no
FROM plan_batches
JOIN (SELECT launch_id, submitted_at FROM launches) USING (launch_id)
WHERE batch_seed IS NOT NULL
WINDOW w AS (
    PARTITION BY scenario, model_path, batch_seed, population, runs_per_batch, first_year, last_year
    ORDER BY submitted_at, launch_id, batch
)
QUALIFY repeat_no > 0
