-- uses: setting_values
SELECT launch_id, arg_min(field, place) FILTER (failure = 'missing') AS missing_field
FROM setting_values
GROUP BY launch_id
