-- uses: validate_scenarios
SELECT v.* EXCLUDE (error, error_field), l.submitted_at, l.site
FROM validate_scenarios v
JOIN launches l USING (launch_id)
WHERE error IS NULL
