-- uses: latest_rows, catalog_new_outputs, replace_manifest_table
WITH sized AS (
    SELECT path, rel_path, bool_or(NOT is_dir) AS is_file,
           max(size_bytes) FILTER (NOT is_dir) AS size_bytes
    FROM latest_rows
    WHERE NOT ends_with(path, 'logs') AND path NOT IN (SELECT path FROM replace_manifest_table)
    GROUP BY path, rel_path
)
SELECT path,
       CASE WHEN path IN (SELECT path FROM catalog_new_outputs) THEN 'superseded'
            ELSE 'never_listed' END AS reason,
       count(*) FILTER (is_file) AS files, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM sized
GROUP BY path
