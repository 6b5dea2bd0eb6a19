-- uses: entry_rows
WITH moments AS (
    SELECT root, listed_at, row_number() OVER w AS place, lead(listed_at) OVER w AS next_at
    FROM (SELECT DISTINCT root, listed_at FROM file_inventory)
    WINDOW w AS (PARTITION BY root ORDER BY listed_at)
), islands AS (
    SELECT *, place - row_number() OVER (PARTITION BY root, name ORDER BY listed_at) AS island
    FROM (SELECT DISTINCT root, name, listed_at FROM entry_rows)
    JOIN moments USING (root, listed_at)
)
SELECT root, name, min(listed_at) AS first_seen_at, max(listed_at) AS last_seen_at,
       count(*) AS listings, arg_max_null(next_at, listed_at) AS gone_at
FROM islands
GROUP BY root, name, island
