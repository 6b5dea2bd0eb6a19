-- uses: catalog_new_outputs
WITH finished AS (
    SELECT scenario, launch_id, max(event_time) AS finished_at
    FROM launches
    JOIN run_events USING (launch_id)
    WHERE kind = 'finish' AND scenario <> ''
    GROUP BY ALL
), sized AS (
    SELECT scenario, launch_id, finished_at, count(path) AS entries
    FROM finished
    LEFT JOIN catalog_new_outputs USING (scenario, launch_id)
    GROUP BY ALL
)
SELECT scenario, row_number() OVER timeline AS version, launch_id, finished_at,
       lead(finished_at) OVER timeline AS replaced_at, entries, lag(entries) OVER timeline AS earlier_entries
FROM sized
WINDOW timeline AS (PARTITION BY scenario ORDER BY finished_at, launch_id)
