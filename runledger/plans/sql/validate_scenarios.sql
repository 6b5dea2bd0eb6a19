-- uses: setting_values, coerce_integers, check_required_paths
WITH first_failures AS (
    SELECT launch_id, arg_min(failure, place) AS failure, arg_min(field, place) AS field
    FROM setting_values
    WHERE failure IS NOT NULL
    GROUP BY launch_id
)
SELECT launch_id, l.scenario, n.first_year, n.last_year, n.population, n.starting_seed,
       n.runs_per_batch, n.batches, l.model_path,
       coalesce(failure, path_error) AS error,
       coalesce(field, CASE WHEN path_error IS NOT NULL THEN 'model_path' END) AS error_field
FROM launches l
JOIN coerce_integers n USING (launch_id)
JOIN check_required_paths USING (launch_id)
LEFT JOIN first_failures USING (launch_id)
