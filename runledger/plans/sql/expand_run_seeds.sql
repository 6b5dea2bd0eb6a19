-- uses: plan_batches
WITH runs AS (
    SELECT launch_id, batch, run, scenario,
           try_cast(batch_seed::HUGEINT + run - 1 AS BIGINT) AS run_seed
    FROM (SELECT *, unnest(generate_series(1, runs_per_batch)) AS run FROM plan_batches)
)
SELECT r.*,
       row_number() OVER (PARTITION BY r.scenario, run_seed ORDER BY submitted_at, launch_id) AS use_no
FROM runs r
JOIN launches USING (launch_id)
WHERE run_seed IS NOT NULL
