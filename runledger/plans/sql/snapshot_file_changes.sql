SELECT launch_id, rel_path,
       CASE WHEN b.phase IS NULL THEN 'added'
            WHEN a.phase IS NULL THEN 'removed'
            WHEN a.is_dir <> b.is_dir OR a.size_bytes <> b.size_bytes
              OR a.modified_at <> b.modified_at OR a.checksum <> b.checksum THEN 'changed'
       END AS change,
       b.size_bytes AS bytes_before, a.size_bytes AS bytes_after
FROM (SELECT DISTINCT * FROM file_inventory WHERE phase = 'before') b
FULL JOIN (SELECT DISTINCT * FROM file_inventory WHERE phase = 'after') a USING (launch_id, rel_path)
WHERE change IS NOT NULL
  AND coalesce(a.launch_id, b.launch_id) IN (
      SELECT launch_id FROM file_inventory WHERE phase = 'after'
      UNION SELECT launch_id FROM run_events WHERE kind = 'finish')
