-- uses: accepted_launches, expand_run_seeds, catalog_new_outputs
WITH seeds AS (
    SELECT launch_id, run_seed, true AS planned FROM expand_run_seeds
    UNION ALL BY NAME
    SELECT launch_id, run_seed, false AS planned, path, sim_year
    FROM accepted_launches
    JOIN catalog_new_outputs USING (scenario, launch_id)
    JOIN run_results USING (path)
), counted AS (
    SELECT launch_id, run_seed, last_year::HUGEINT - first_year + 1 AS years_planned,
           bool_or(planned) AS planned, count(DISTINCT path) AS folders,
           count(DISTINCT sim_year) FILTER (sim_year BETWEEN first_year AND last_year) AS years_found
    FROM seeds
    JOIN accepted_launches USING (launch_id)
    WHERE launch_id IN (SELECT launch_id FROM run_events WHERE kind = 'finish')
    GROUP BY ALL
)
SELECT launch_id, run_seed,
       CASE WHEN folders = 0 THEN 'missing'
            WHEN NOT planned THEN 'unplanned'
            WHEN folders > 1 THEN 'repeated'
            WHEN years_found < years_planned THEN 'short' END AS finding,
       folders, years_found
FROM counted
WHERE finding IS NOT NULL
