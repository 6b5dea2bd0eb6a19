-- uses: collect_manifest_results
SELECT scenario, sim_year, measure, count(*) AS runs, avg(value) AS mean_value,
       stddev_samp(value) AS std_dev, quantile_cont(value, 0.025) AS low_value,
       quantile_cont(value, 0.5) AS median_value, quantile_cont(value, 0.975) AS high_value
FROM collect_manifest_results
UNPIVOT (value FOR measure IN (employed_share, mean_pay, hardship_share))
GROUP BY ALL
