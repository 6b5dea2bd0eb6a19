-- uses: resolve_path_links
WITH spans AS (
    SELECT launch_id, coalesce(final_path, model_path) AS real_folder,
           min(event_time) AS began, max(event_time) AS ended
    FROM launches
    JOIN run_events USING (launch_id)
    LEFT JOIN resolve_path_links ON path = model_path
    WHERE model_path <> ''
    GROUP BY ALL
), instants AS (
    SELECT real_folder, instant,
           count(*) FILTER (began < instant AND instant <= ended) AS just_before,
           count(*) FILTER (began <= instant AND instant < ended) AS just_after
    FROM (SELECT DISTINCT real_folder, unnest([began, ended]) AS instant FROM spans)
    JOIN spans USING (real_folder)
    GROUP BY ALL
), periods AS (
    SELECT real_folder, a.instant AS shared_from, min(b.instant) AS shared_until
    FROM instants a
    JOIN instants b USING (real_folder)
    WHERE a.just_before < 2 AND a.just_after >= 2 AND b.instant > a.instant AND b.just_after < 2
    GROUP BY ALL
)
SELECT p.*,
       (SELECT count(*) FROM spans s
        WHERE s.real_folder = p.real_folder
          AND greatest(began, shared_from) < least(ended, shared_until)) AS launch_count,
       (SELECT max(just_after) FROM instants i
        WHERE i.real_folder = p.real_folder AND instant BETWEEN shared_from AND shared_until) AS peak_launches
FROM periods p
