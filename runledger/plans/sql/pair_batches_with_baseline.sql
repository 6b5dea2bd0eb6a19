-- uses: plan_batches
WITH timed AS (
    SELECT p.*, submitted_at FROM plan_batches p JOIN launches USING (launch_id)
)
SELECT p.launch_id, p.batch, p.scenario, p.batch_seed,
       b.launch_id AS baseline_launch_id, b.batch AS baseline_batch
FROM timed p
LEFT JOIN timed b
  ON b.scenario = 'baseline' AND b.submitted_at <= p.submitted_at
 AND b.model_path = p.model_path AND b.batch_seed = p.batch_seed AND b.population = p.population
 AND b.runs_per_batch = p.runs_per_batch
 AND b.first_year = p.first_year AND b.last_year = p.last_year
WHERE p.scenario <> 'baseline'
QUALIFY row_number() OVER (PARTITION BY p.launch_id, p.batch
                           ORDER BY b.submitted_at DESC, b.launch_id DESC, b.batch) = 1
