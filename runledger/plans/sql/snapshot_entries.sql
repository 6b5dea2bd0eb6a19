-- uses: entry_rows
SELECT launch_id, phase, root, name, bool_or(e.is_dir OR rel_path LIKE '%/%') AS is_dir,
       count(*) FILTER (NOT e.is_dir) AS files,
       coalesce(sum(size_bytes) FILTER (NOT e.is_dir), 0)::BIGINT AS total_bytes,
       max(modified_at) AS last_modified
FROM entry_rows e
GROUP BY launch_id, phase, root, name
