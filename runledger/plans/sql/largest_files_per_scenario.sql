WITH added AS (
    SELECT scenario, root || '/' || rel_path AS path, max(size_bytes) AS size_bytes
    FROM (FROM file_inventory WHERE phase = 'after' AND NOT is_dir AND size_bytes IS NOT NULL)
    ANTI JOIN (FROM file_inventory WHERE phase = 'before') USING (scenario, launch_id, root, rel_path)
    GROUP BY ALL
)
SELECT scenario, row_number() OVER (PARTITION BY scenario ORDER BY size_bytes DESC, path) AS size_rank,
       path, size_bytes
FROM added
QUALIFY size_rank <= 10
