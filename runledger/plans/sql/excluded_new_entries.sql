-- uses: entry_rows, new_entries
SELECT scenario, launch_id, path, name, name <> 'logs' AS suspect,
       count(*) FILTER (NOT is_dir) AS files,
       coalesce(sum(size_bytes) FILTER (NOT is_dir), 0)::BIGINT AS total_bytes
FROM new_entries
JOIN entry_rows USING (scenario, launch_id, path, name)
WHERE phase = 'after' AND ends_with(name, 'logs')
GROUP BY ALL
