-- uses: accepted_launches
SELECT launch_id, batch, scenario, model_path,
       try_cast(starting_seed + (batch::HUGEINT - 1) * runs_per_batch AS BIGINT) AS batch_seed,
       population, runs_per_batch, first_year, last_year
FROM (SELECT *, unnest(generate_series(1, batches)) AS batch FROM accepted_launches)
