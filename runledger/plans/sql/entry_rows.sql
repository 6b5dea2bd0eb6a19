-- The distinct snapshot rows, with the name and path of their entry.
SELECT DISTINCT *, split_part(rel_path, '/', 1) AS name, root || '/' || name AS path
FROM file_inventory
