-- uses: catalog_new_outputs, current_launches
SELECT scenario, line_no, launch_id, path
FROM catalog_new_outputs
JOIN current_launches USING (scenario, launch_id)
