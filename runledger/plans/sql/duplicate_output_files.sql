-- uses: latest_rows
SELECT checksum, size_bytes, count(DISTINCT root || '/' || rel_path) AS copies,
       count(DISTINCT root) AS roots, min(root || '/' || rel_path) AS keep_path,
       (copies - 1) * size_bytes AS spare_bytes
FROM latest_rows
WHERE NOT is_dir AND checksum IS NOT NULL AND size_bytes > 0
GROUP BY checksum, size_bytes
HAVING copies >= 2
