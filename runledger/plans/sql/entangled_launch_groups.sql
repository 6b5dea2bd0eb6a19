-- uses: catalog_new_outputs, contested_entries
WITH RECURSIVE links AS (
    SELECT DISTINCT a.launch_id, b.launch_id AS other
    FROM catalog_new_outputs a
    JOIN catalog_new_outputs b ON a.path = b.path AND a.launch_id <> b.launch_id
), reachable AS (
    SELECT launch_id, other FROM links
    UNION
    SELECT r.launch_id, l.other FROM reachable r JOIN links l ON l.launch_id = r.other
), members AS (
    SELECT launch_id, min(other) AS group_id FROM reachable GROUP BY launch_id
), totals AS (
    SELECT group_id, count(DISTINCT launch_id) AS group_launches,
           count(DISTINCT scenario) AS group_scenarios, count(DISTINCT c.path) AS shared_paths
    FROM members
    JOIN catalog_new_outputs o USING (launch_id)
    LEFT JOIN contested_entries c ON c.path = o.path
    GROUP BY group_id
)
SELECT * FROM members JOIN totals USING (group_id)
