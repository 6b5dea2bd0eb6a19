-- uses: exclude_suffix
SELECT scenario, launch_id,
       row_number() OVER (PARTITION BY scenario, launch_id ORDER BY path) AS line_no, path
FROM exclude_suffix
