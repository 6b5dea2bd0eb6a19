-- uses: expand_run_seeds
WITH islands AS (
    SELECT *, run_seed::HUGEINT - dense_rank() OVER (PARTITION BY scenario ORDER BY run_seed) AS island
    FROM expand_run_seeds
)
SELECT scenario, min(run_seed) AS first_seed, max(run_seed) AS last_seed,
       count(DISTINCT launch_id) AS launch_count, count(*) FILTER (use_no = 2) AS reused_seeds
FROM islands
GROUP BY scenario, island
