WITH wanted AS (
    SELECT model_path, rel_path, size_bytes, checksum, model_path || '/' || rel_path AS destination
    FROM (SELECT DISTINCT model_path FROM launches WHERE model_path <> ''), master_files
    WHERE model_path IN (SELECT path FROM path_catalog c WHERE c.is_dir)
      AND NOT master_files.is_dir
      AND (rel_path IN ('multirun.jar', 'singlerun.jar') OR regexp_full_match(
               rel_path, 'input/InitialPopulations/population_initial_UK_[^/]*\.csv'))
), probed AS (
    SELECT DISTINCT path, is_dir, checksum FROM path_catalog
)
SELECT model_path, rel_path,
       CASE WHEN parent.is_dir IS NOT TRUE OR found.is_dir THEN 'blocked'
            WHEN found.path IS NULL THEN 'create'
            WHEN found.checksum = wanted.checksum THEN 'keep'
            ELSE 'replace' END AS action,
       CASE WHEN action IN ('create', 'replace') THEN size_bytes ELSE 0 END AS bytes_to_copy
FROM wanted
LEFT JOIN probed found ON found.path = destination
LEFT JOIN probed parent ON parent.path = regexp_replace(destination, '/[^/]*$', '')
