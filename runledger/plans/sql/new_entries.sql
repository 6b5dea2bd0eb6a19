-- uses: entry_rows
SELECT scenario, launch_id, name, path FROM entry_rows WHERE phase = 'after'
EXCEPT
SELECT scenario, launch_id, name, path FROM entry_rows WHERE phase = 'before'
