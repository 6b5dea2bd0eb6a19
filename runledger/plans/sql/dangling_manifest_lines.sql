-- uses: entry_rows, latest_rows, replace_manifest_table
SELECT m.*, (SELECT max(listed_at) FROM entry_rows e WHERE e.path = m.path) AS last_seen_at
FROM replace_manifest_table m
WHERE path NOT IN (SELECT path FROM latest_rows)
