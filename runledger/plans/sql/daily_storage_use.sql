WITH files AS (
    SELECT root, listed_at, rel_path, max(size_bytes) FILTER (NOT is_dir) AS size_bytes
    FROM file_inventory
    GROUP BY ALL
), sizes AS (
    SELECT root, listed_at, listed_at::DATE AS listed_on, coalesce(sum(size_bytes), 0) AS size
    FROM files
    GROUP BY ALL
), last_known AS (
    SELECT days.listed_on, root, arg_max(size, listed_at) AS size, max(sizes.listed_on) AS last_listed_on
    FROM (SELECT DISTINCT listed_on FROM sizes) days
    JOIN sizes ON sizes.listed_on <= days.listed_on
    GROUP BY ALL
)
SELECT listed_on, count(*) FILTER (last_listed_on = listed_on) AS folders_listed,
       (sum(size) - lag(sum(size), 1, 0) OVER (ORDER BY listed_on))::BIGINT AS growth_bytes,
       sum(size)::BIGINT AS total_bytes
FROM last_known
GROUP BY listed_on
