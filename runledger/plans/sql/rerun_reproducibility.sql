-- uses: uncontested_values
WITH cells AS (
    SELECT *, count(value) OVER cell >= 2 AS compared, count(DISTINCT value) OVER cell >= 2 AS differs
    FROM uncontested_values
    WINDOW cell AS (
        PARTITION BY scenario, model_path, population, first_year, run_seed, sim_year, measure)
)
SELECT scenario, model_path, population, first_year, run_seed, count(DISTINCT path) AS folders,
       count(DISTINCT (sim_year, measure)) FILTER (compared) AS compared_cells,
       count(DISTINCT (sim_year, measure)) FILTER (differs) AS differing_cells,
       CASE WHEN compared_cells > 0 THEN differing_cells = 0 END AS reproducible
FROM cells
GROUP BY scenario, model_path, population, first_year, run_seed
HAVING folders >= 2
