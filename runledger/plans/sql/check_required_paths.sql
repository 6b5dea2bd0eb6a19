SELECT launch_id, model_path,
       CASE WHEN NOT EXISTS (FROM path_catalog WHERE path = model_path AND is_dir)
            THEN 'not_a_directory'
            WHEN NOT EXISTS (FROM path_catalog
                             WHERE path = model_path || '/multirun.jar' AND NOT is_dir)
            THEN 'missing_file' END AS path_error
FROM launches
