-- uses: population_records
WITH people AS (
    SELECT source_file, weight, unnest(['age_decade', 'sex', 'region', 'activity']) AS trait,
           unnest([floor(age / 10)::BIGINT::VARCHAR, sex, region, activity]) AS category
    FROM population_records
    WHERE weight > 0
), shares AS (
    SELECT source_file, trait, category,
           sum(weight) / sum(sum(weight)) OVER (PARTITION BY source_file, trait) AS share
    FROM people
    GROUP BY source_file, trait, category
), compared AS (
    SELECT *, sum(share) OVER (PARTITION BY trait, category)
                  / (SELECT count(DISTINCT source_file) FROM shares) AS usual
    FROM shares
)
SELECT source_file, trait, count(*) AS categories, (sum(abs(share - usual)) + 1 - sum(usual)) / 2 AS distance
FROM compared
GROUP BY ALL
