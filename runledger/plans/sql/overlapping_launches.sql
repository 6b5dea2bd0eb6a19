WITH spans AS (
    SELECT launch_id, model_path, scenario, min(event_time) AS began, max(event_time) AS ended
    FROM launches
    JOIN run_events USING (launch_id)
    WHERE model_path <> ''
    GROUP BY ALL
)
SELECT a.launch_id AS launch_a, b.launch_id AS launch_b, model_path,
       greatest(a.began, b.began) AS overlap_start, least(a.ended, b.ended) AS overlap_end,
       coalesce(a.scenario = b.scenario, false) AS same_scenario
FROM spans a
JOIN spans b USING (model_path)
WHERE a.launch_id < b.launch_id AND overlap_start < overlap_end
