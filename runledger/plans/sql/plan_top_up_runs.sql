-- uses: result_convergence, expand_run_seeds
WITH all_seeds AS (
    SELECT scenario, sim_year, seeds_so_far AS seeds, std_error,
           ceil(seeds * (std_error / 0.003) ** 2)::BIGINT - seeds AS more_runs
    FROM result_convergence
    QUALIFY run_seed = max(run_seed) OVER (PARTITION BY scenario, sim_year)
), free AS (
    SELECT scenario, TRY_CAST(max(run_seed)::HUGEINT + 1 AS BIGINT) AS next_seed
    FROM expand_run_seeds
    GROUP BY scenario
)
SELECT *
FROM all_seeds
LEFT JOIN free USING (scenario)
WHERE more_runs > 0
QUALIFY row_number() OVER (PARTITION BY scenario ORDER BY more_runs DESC, sim_year DESC) = 1
