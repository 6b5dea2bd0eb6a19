-- uses: cumulative_manifests, finite_results
WITH seeds AS (
    SELECT scenario, sim_year, run_seed, avg(employed_share) AS value
    FROM cumulative_manifests
    JOIN finite_results USING (path)
    WHERE employed_share IS NOT NULL
    GROUP BY ALL
)
SELECT scenario, sim_year, run_seed, count(*) OVER w AS seeds_so_far, avg(value) OVER w AS running_mean,
       stddev_samp(value) OVER w / sqrt(count(*) OVER w) AS std_error
FROM seeds
WINDOW w AS (PARTITION BY scenario, sim_year ORDER BY run_seed)
