-- uses: accepted_launches
SELECT scenario, launch_id, submitted_at,
       min(submitted_at) OVER (PARTITION BY scenario) AS first_submitted_at,
       first_year, last_year, population, starting_seed, runs_per_batch, batches, model_path
FROM accepted_launches
QUALIFY row_number() OVER (PARTITION BY scenario ORDER BY submitted_at DESC, launch_id DESC) = 1
