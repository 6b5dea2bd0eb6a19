SELECT scenario, launch_id
FROM launches
JOIN run_events USING (launch_id)
WHERE kind = 'finish' AND scenario <> ''
QUALIFY row_number() OVER (PARTITION BY scenario ORDER BY event_time DESC, launch_id DESC) = 1
