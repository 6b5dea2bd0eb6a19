-- uses: catalog_new_outputs
SELECT scenario, row_number() OVER (PARTITION BY scenario ORDER BY path) AS line_no, path,
       min(launch_id) AS first_launch_id, count(DISTINCT launch_id) AS launch_count
FROM catalog_new_outputs
GROUP BY scenario, path
