WITH recorded (table_name, key, content, lacks_a_value) AS (
    SELECT 'launches', json_array(launch_id)::VARCHAR, to_json(t)::VARCHAR,
           launch_id IS NULL OR submitted_at IS NULL
    FROM launches t
    UNION ALL
    SELECT 'path_catalog', json_array(path)::VARCHAR, to_json(t)::VARCHAR,
           path IS NULL
    FROM path_catalog t
    UNION ALL
    SELECT 'master_files', json_array(rel_path)::VARCHAR, to_json(t)::VARCHAR,
           rel_path IS NULL OR is_dir IS NULL
    FROM master_files t
    UNION ALL
    SELECT 'file_inventory', json_array(launch_id, phase, rel_path)::VARCHAR, to_json(t)::VARCHAR,
           launch_id IS NULL OR phase IS NULL OR rel_path IS NULL OR listed_at IS NULL OR scenario IS NULL
           OR root IS NULL OR is_dir IS NULL
    FROM file_inventory t
    UNION ALL
    SELECT 'run_events', json_array(event_id)::VARCHAR, to_json(t)::VARCHAR,
           event_id IS NULL OR launch_id IS NULL OR kind IS NULL OR event_time IS NULL
           OR received_at IS NULL
    FROM run_events t
    UNION ALL
    SELECT 'console_lines', json_array(launch_id, channel, line_no)::VARCHAR, to_json(t)::VARCHAR,
           launch_id IS NULL OR channel IS NULL OR line_no IS NULL OR line IS NULL
    FROM console_lines t
    UNION ALL
    SELECT 'population_lines', json_array(file_name, line_no)::VARCHAR, to_json(t)::VARCHAR,
           file_name IS NULL OR line_no IS NULL OR line IS NULL
    FROM population_lines t
    UNION ALL
    SELECT 'run_results', json_array(path, run_seed, sim_year)::VARCHAR, to_json(t)::VARCHAR,
           path IS NULL OR run_seed IS NULL OR sim_year IS NULL
    FROM run_results t
), per_key AS (
    SELECT table_name, count(*) AS all_rows, count(DISTINCT content) AS variants,
           count(*) FILTER (lacks_a_value) AS incomplete
    FROM recorded
    GROUP BY table_name, key
), names AS (
    SELECT unnest(['launches', 'path_catalog', 'master_files', 'file_inventory', 'run_events',
                   'console_lines', 'population_lines', 'run_results']) AS table_name
)
SELECT table_name, coalesce(sum(all_rows), 0)::BIGINT AS row_count,
       coalesce(sum(all_rows - variants), 0)::BIGINT AS copies,
       coalesce(sum(incomplete), 0)::BIGINT AS incomplete_rows,
       count(*) FILTER (variants > 1) AS conflicting_keys,
       incomplete_rows = 0 AND conflicting_keys = 0
           AND (copies = 0 OR table_name NOT IN ('launches', 'master_files', 'population_lines')) AS sound
FROM names
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
