-- uses: resolve_path_links, launch_states
WITH running AS (
    SELECT launch_id FROM launch_states WHERE state = 'running'
), located AS (
    SELECT launch_id, model_path, coalesce(final_path, model_path) AS real_folder
    FROM launches
    LEFT JOIN resolve_path_links ON path = model_path
    WHERE model_path <> ''
), files AS (
    SELECT DISTINCT path, size_bytes, real_folder
    FROM (SELECT real_folder, model_path || unnest(['/input/input.mv.db', '/input/input.mv.db.lock']) AS path
          FROM located)
    JOIN path_catalog USING (path)
    WHERE NOT is_dir
)
SELECT path, size_bytes, count(launch_id) AS running_launches,
       CASE WHEN running_launches > 0 THEN 'keep' ELSE 'delete' END AS action
FROM files
LEFT JOIN (FROM located SEMI JOIN running USING (launch_id)) USING (real_folder)
GROUP BY path, size_bytes
