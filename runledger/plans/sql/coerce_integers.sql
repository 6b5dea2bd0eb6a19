-- uses: setting_values
SELECT launch_id,
       max(parsed_value) FILTER (field = 'first_year') AS first_year,
       max(parsed_value) FILTER (field = 'last_year') AS last_year,
       max(parsed_value) FILTER (field = 'population') AS population,
       max(parsed_value) FILTER (field = 'starting_seed') AS starting_seed,
       max(parsed_value) FILTER (field = 'runs_per_batch') AS runs_per_batch,
       max(parsed_value) FILTER (field = 'batches') AS batches,
       arg_min(field, place) FILTER (place BETWEEN 2 AND 7 AND failure IS NOT NULL) AS invalid_field
FROM setting_values
GROUP BY launch_id
