-- Every setting of every launch, with its place in the order of checking and its number, if any.
WITH settings AS (
    SELECT launch_id,
           unnest(range(1, 9)) AS place,
           unnest(['scenario', 'first_year', 'last_year', 'population', 'starting_seed',
                   'runs_per_batch', 'batches', 'model_path']) AS field,
           unnest([scenario, first_year, last_year, population, starting_seed,
                   runs_per_batch, batches, model_path]) AS raw_value
    FROM launches
), numbers AS (
    SELECT *,
           place BETWEEN 2 AND 7 AS is_number,
           regexp_replace(raw_value, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS bare,
           CASE WHEN is_number
                 AND NOT regexp_matches(bare, '(^|[^0-9])_|_([^0-9]|$)')
                 AND regexp_full_match(replace(bare, '_', ''),
                                       '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(replace(bare, '_', '') AS DOUBLE) END AS number
    FROM settings
)
SELECT launch_id, place, field, raw_value, number,
       CASE WHEN abs(number) < pow(2, 63) THEN try_cast(trunc(number) AS BIGINT) END AS parsed_value,
       CASE WHEN raw_value IS NULL OR raw_value = '' THEN 'missing'
            WHEN is_number AND parsed_value IS NULL THEN 'invalid' END AS failure
FROM numbers
