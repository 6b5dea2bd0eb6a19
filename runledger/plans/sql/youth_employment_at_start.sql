-- uses: population_records
SELECT source_file, coalesce(region, 'unknown') AS region, count(*) AS records, sum(weight) AS people,
       coalesce(sum(weight) FILTER (activity = 'employed'), 0)
           / sum(weight) FILTER (activity IS NOT NULL) AS employed_share,
       coalesce(sum(weight) FILTER (activity NOT IN ('employed', 'student')), 0)
           / sum(weight) FILTER (activity IS NOT NULL) AS neet_share,
       sum(weight * hourly_pay) / sum(weight) FILTER (hourly_pay IS NOT NULL) AS mean_pay
FROM population_records
WHERE age BETWEEN 16 AND 24 AND weight > 0
GROUP BY ALL
