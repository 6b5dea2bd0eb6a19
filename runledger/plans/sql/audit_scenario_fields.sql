-- uses: setting_values
SELECT launch_id, field,
       CASE WHEN failure IS NOT NULL THEN failure
            WHEN abs(number) >= pow(2, 53) THEN 'imprecise'
            WHEN number <> trunc(number) THEN 'truncated' END AS problem,
       raw_value, parsed_value
FROM setting_values
WHERE problem IS NOT NULL
