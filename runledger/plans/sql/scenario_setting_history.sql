-- uses: accepted_launches
WITH compared AS (
    SELECT scenario, launch_id, submitted_at, row_number() OVER w AS place,
           concat_ws(',',
               CASE WHEN first_year <> lag(first_year) OVER w THEN 'first_year' END,
               CASE WHEN last_year <> lag(last_year) OVER w THEN 'last_year' END,
               CASE WHEN population <> lag(population) OVER w THEN 'population' END,
               CASE WHEN starting_seed <> lag(starting_seed) OVER w THEN 'starting_seed' END,
               CASE WHEN runs_per_batch <> lag(runs_per_batch) OVER w THEN 'runs_per_batch' END,
               CASE WHEN batches <> lag(batches) OVER w THEN 'batches' END,
               CASE WHEN model_path <> lag(model_path) OVER w THEN 'model_path' END) AS changed
    FROM accepted_launches
    WINDOW w AS (PARTITION BY scenario ORDER BY submitted_at, launch_id)
), versioned AS (
    SELECT *,
           1 + count(*) FILTER (changed <> '') OVER (PARTITION BY scenario ORDER BY place) AS version
    FROM compared
)
SELECT scenario, version, arg_min(launch_id, place) AS launch_id, min(submitted_at) AS valid_from,
       lead(min(submitted_at)) OVER (PARTITION BY scenario ORDER BY version) AS valid_to,
       count(*) AS launch_count, arg_min(changed, place) AS changed
FROM versioned
GROUP BY scenario, version
