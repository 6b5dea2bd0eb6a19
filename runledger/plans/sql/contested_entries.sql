-- uses: catalog_new_outputs
SELECT path, count(DISTINCT launch_id) AS launch_count, count(DISTINCT scenario) AS scenario_count,
       min(launch_id) AS first_launch_id, max(launch_id) AS last_launch_id
FROM catalog_new_outputs
GROUP BY path
HAVING launch_count >= 2
