-- Walks backwards from the ends of chains. A link that is never reached belongs to a loop.
WITH RECURSIVE links AS (
    SELECT DISTINCT path, link_target FROM path_catalog WHERE link_target IS NOT NULL
), ends AS (
    SELECT path, link_target AS final_path, 1::BIGINT AS hops
    FROM links
    WHERE link_target NOT IN (SELECT path FROM links)
    UNION ALL
    SELECT links.path, final_path, hops + 1 FROM links JOIN ends ON links.link_target = ends.path
)
SELECT path,
       CASE WHEN hops IS NULL THEN 'loop'
            WHEN final_path IN (SELECT path FROM path_catalog) THEN 'resolved'
            ELSE 'dangling' END AS outcome,
       final_path, hops
FROM links
LEFT JOIN ends USING (path)
