-- uses: validate_scenarios, catalog_new_outputs
WITH progress AS (
    SELECT launch_id, scenario, batches,
           max(event_time) FILTER (kind = 'finish') AS finished_at,
           CASE WHEN error IS NOT NULL THEN 'rejected'
                WHEN finished_at IS NOT NULL THEN 'finished'
                WHEN count(event_id) > 0 THEN 'unfinished'
                ELSE 'not_started' END AS status
    FROM validate_scenarios
    LEFT JOIN run_events USING (launch_id)
    GROUP BY launch_id, scenario, batches, error
), counted AS (
    SELECT scenario, launch_id, count(*) AS lines FROM catalog_new_outputs GROUP BY ALL
)
SELECT launch_id, scenario, status,
       CASE WHEN status <> 'rejected' THEN greatest(batches, 0) END AS planned_batches,
       CASE WHEN status = 'finished' THEN coalesce(lines, 0) END AS new_entries,
       status = 'finished' AND row_number() OVER (
           PARTITION BY scenario, status ORDER BY finished_at DESC, launch_id DESC) = 1 AS published
FROM progress
LEFT JOIN counted USING (scenario, launch_id)
