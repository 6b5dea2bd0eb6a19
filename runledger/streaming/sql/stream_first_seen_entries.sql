-- uses: entry_rows
SELECT root, name, min(listed_at) AS first_seen_at, max(listed_at) AS last_seen_at,
       first(launch_id ORDER BY listed_at, launch_id) AS first_launch_id
FROM entry_rows
WHERE NOT ends_with(name, 'logs')
GROUP BY ALL
