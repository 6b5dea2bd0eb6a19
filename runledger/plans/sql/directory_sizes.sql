-- uses: latest_rows
WITH directories AS (
    SELECT root, '' AS dir_path FROM latest_rows
    UNION SELECT root, rel_path FROM latest_rows WHERE is_dir
    UNION SELECT root, unnest([left(rel_path, place - 1)
                               FOR place IN range(1, length(rel_path) + 1) IF rel_path[place] = '/'])
          FROM latest_rows
), sized AS (
    SELECT root, rel_path, max(size_bytes) AS size_bytes FROM latest_rows WHERE NOT is_dir GROUP BY ALL
)
SELECT d.root, dir_path, count(rel_path) AS files, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM directories d
LEFT JOIN sized f ON f.root = d.root AND (dir_path = '' OR starts_with(rel_path, dir_path || '/'))
GROUP BY ALL
