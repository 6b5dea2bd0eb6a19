-- uses: batch_attempts, accepted_launches
WITH compared AS (
    SELECT node, ln(seconds) - avg(ln(seconds)) OVER same_size AS excess
    FROM batch_attempts
    JOIN accepted_launches USING (launch_id)
    WHERE outcome = 'succeeded' AND seconds > 0 AND node IS NOT NULL
    WINDOW same_size AS (PARTITION BY population, runs_per_batch, last_year::HUGEINT - first_year)
    QUALIFY count(DISTINCT node) OVER same_size > 1
)
SELECT node, count(*) AS batches, exp(avg(excess)) AS slowdown FROM compared GROUP BY node
