-- uses: accepted_launches, plan_batches
SELECT launch_id, 0::BIGINT AS step, scenario, model_path,
       printf('-s %d -g false -DBSetup', first_year) AS arguments
FROM accepted_launches
UNION ALL
SELECT launch_id, batch, scenario, model_path,
       printf('-r %s -p %d -n %d -s %d -e %d -g false',
              (starting_seed + (batch::HUGEINT - 1) * runs_per_batch)::VARCHAR,
              population, runs_per_batch, first_year, last_year)
FROM accepted_launches
JOIN (SELECT launch_id, batch FROM plan_batches) USING (launch_id)
