-- uses: accepted_launches
WITH requests AS (
    SELECT coalesce(site, 'unknown') AS site, scenario,
           greatest(batches, 0)::DOUBLE AS batch_count,
           batch_count * greatest(runs_per_batch, 0) AS runs,
           runs * greatest(population, 0) * greatest(last_year::HUGEINT - first_year + 1, 0) AS work
    FROM accepted_launches
), levels AS (
    SELECT 'scenario' AS level, * FROM requests
    UNION ALL SELECT 'site', * REPLACE ('' AS scenario) FROM requests
    UNION ALL SELECT 'all', * REPLACE ('' AS site, '' AS scenario) FROM requests
)
SELECT level, site, scenario, count(*) AS launch_count, sum(batch_count) AS total_batches,
       sum(runs) AS total_runs, sum(work) AS person_years
FROM levels
GROUP BY ALL
