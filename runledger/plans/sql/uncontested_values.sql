-- uses: accepted_launches, catalog_new_outputs, contested_entries, finite_results
SELECT scenario, model_path, population, first_year, run_seed, path, sim_year,
       unnest(['employed_share', 'mean_pay', 'hardship_share']) AS measure,
       unnest([employed_share, mean_pay, hardship_share]) AS value
FROM accepted_launches
JOIN catalog_new_outputs USING (scenario, launch_id)
JOIN finite_results USING (path)
WHERE path NOT IN (SELECT path FROM contested_entries)
