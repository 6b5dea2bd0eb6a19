SELECT DISTINCT path, run_seed, sim_year,
       CASE WHEN isfinite(employed_share) THEN employed_share END AS employed_share,
       CASE WHEN isfinite(mean_pay) THEN mean_pay END AS mean_pay,
       CASE WHEN isfinite(hardship_share) THEN hardship_share END AS hardship_share
FROM run_results
