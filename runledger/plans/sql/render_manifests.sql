-- uses: catalog_new_outputs, current_launches
SELECT scenario, coalesce((line_no - 1) // 4096, 0) + 1 AS part,
       coalesce(string_agg(path || chr(10), '' ORDER BY line_no), '') AS manifest
FROM current_launches
LEFT JOIN catalog_new_outputs USING (scenario, launch_id)
GROUP BY ALL
