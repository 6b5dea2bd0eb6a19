-- uses: parsed_population_lines, population_records
WITH files AS (
    SELECT DISTINCT file_name AS source_file
    FROM population_lines
    WHERE regexp_full_match(file_name, 'population_initial_UK_[^/]*\.csv')
), people AS (
    SELECT source_file, person_id, count(*) AS copies, count(DISTINCT r) AS variants
    FROM population_records r
    GROUP BY ALL
)
SELECT source_file, count(r.source_file) AS records,
       (SELECT count(*) FROM parsed_population_lines p
        WHERE p.source_file = files.source_file AND NOT well_formed) AS malformed,
       count(DISTINCT person_id) AS persons, count(DISTINCT household_id) AS households,
       count(r.source_file) FILTER (person_id IS NULL OR household_id IS NULL) AS missing_ids,
       count(DISTINCT person_id) FILTER (copies > 1) AS repeated_ids,
       count(DISTINCT person_id) FILTER (variants > 1) AS conflicting_ids,
       coalesce(sum(weight), 0) AS total_weight
FROM files
LEFT JOIN population_records r USING (source_file)
LEFT JOIN people USING (source_file, person_id)
GROUP BY source_file
