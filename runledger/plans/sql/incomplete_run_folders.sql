-- uses: latest_rows
WITH held AS (
    SELECT root, name, rel_path[instr(rel_path, '/') + 1:] AS inner_path, max(size_bytes) AS size_bytes
    FROM latest_rows
    WHERE NOT is_dir AND rel_path LIKE '%/%' AND NOT ends_with(name, 'logs')
    GROUP BY ALL
), expected AS (
    SELECT root, inner_path
    FROM held
    JOIN (SELECT root, count(DISTINCT name) AS folders FROM held GROUP BY root) USING (root)
    GROUP BY root, inner_path, folders
    HAVING count(*) >= 2 AND 2 * count(*) > folders
)
SELECT root, name, inner_path, CASE WHEN size_bytes = 0 THEN 'empty' ELSE 'missing' END AS problem
FROM (SELECT DISTINCT root, name FROM held JOIN expected USING (root, inner_path))
JOIN expected USING (root)
LEFT JOIN held USING (root, name, inner_path)
WHERE held.name IS NULL OR size_bytes = 0
