-- uses: uncontested_values
WITH means AS (
    SELECT * EXCLUDE (path, value), avg(value) AS value
    FROM uncontested_values
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT p.scenario, model_path, sim_year, measure, count(*) AS pairs,
       avg(p.value - b.value) AS mean_effect,
       stddev_samp(p.value - b.value) / sqrt(count(*)) AS std_error
FROM means p
JOIN means b USING (model_path, population, first_year, run_seed, sim_year, measure)
WHERE p.scenario <> 'baseline' AND b.scenario = 'baseline'
GROUP BY ALL
