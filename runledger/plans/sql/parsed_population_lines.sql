-- Every line of a population file that is meant as a record, with its fields if it is well formed.
WITH chosen AS (
    SELECT file_name AS source_file,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){8}') AS splits,
           [nullif(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"')
                        ELSE field END, '')
            FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1)] AS texts
    FROM population_lines
    WHERE regexp_full_match(file_name, 'population_initial_UK_[^/]*\.csv')
      AND NOT regexp_full_match(line, ' *')
      AND line <> 'person_id,household_id,age,sex,region,activity,hourly_pay,weight'
)
SELECT source_file,
       try_cast(texts[1] AS BIGINT) AS person_id, try_cast(texts[2] AS BIGINT) AS household_id,
       try_cast(texts[3] AS INTEGER) AS age, texts[4] AS sex, texts[5] AS region,
       texts[6] AS activity,
       try_cast(texts[7] AS DOUBLE) AS hourly_pay, try_cast(texts[8] AS DOUBLE) AS weight,
       (splits
        AND (texts[1] IS NULL OR texts[1] SIMILAR TO '-?[0-9]+' AND person_id IS NOT NULL)
        AND (texts[2] IS NULL OR texts[2] SIMILAR TO '-?[0-9]+' AND household_id IS NOT NULL)
        AND (texts[3] IS NULL OR texts[3] SIMILAR TO '-?[0-9]+' AND age IS NOT NULL)
        AND (texts[7] IS NULL OR texts[7] SIMILAR TO '-?[0-9]+(\.[0-9]+)?' AND isfinite(hourly_pay))
        AND (texts[8] IS NULL OR texts[8] SIMILAR TO '-?[0-9]+(\.[0-9]+)?' AND isfinite(weight))
       ) IS TRUE AS well_formed
FROM chosen
