-- uses: replace_manifest_table, finite_results
SELECT scenario, path, run_seed, sim_year, launch_id, employed_share, mean_pay, hardship_share
FROM replace_manifest_table
JOIN finite_results USING (path)
