-- uses: check_required_paths
WITH folders AS (
    SELECT model_path, count(*) AS launch_count, path_error
    FROM check_required_paths
    WHERE model_path <> ''
    GROUP BY ALL
), files AS (
    SELECT DISTINCT path, size_bytes FROM path_catalog WHERE NOT is_dir
)
SELECT *,
       (SELECT count(*) FROM files
        WHERE model_path = regexp_extract(
            path, '(?s)^(.*)/input/InitialPopulations/population_initial_UK_[^/]*\.csv$', 1)
       ) AS population_files,
       (SELECT coalesce(sum(size_bytes), 0)::BIGINT FROM files
        WHERE model_path = regexp_extract(path, '(?s)^(.*)/input/input\.mv\.db(\.lock)?$', 1)
       ) AS leftover_bytes
FROM folders
