-- uses: batch_attempts
WITH pieces AS (
    SELECT midnight::DATE AS run_date, greatest(started_at, midnight) AS began,
           least(ended_at, midnight + INTERVAL 1 DAY) AS ended
    FROM (SELECT *, unnest(range(started_at::DATE::TIMESTAMP, ended_at, INTERVAL 1 DAY)) AS midnight
          FROM batch_attempts
          WHERE seconds > 0)
)
SELECT run_date, count(*) AS active_batches,
       sum(epoch_us(ended) - epoch_us(began)) / 3.6e9 AS batch_hours,
       max((SELECT count(*) FROM pieces other
            WHERE other.run_date = p.run_date AND other.began <= p.began AND p.began < other.ended)
       ) AS peak_batches
FROM pieces p
GROUP BY run_date
