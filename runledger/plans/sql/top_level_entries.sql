-- uses: entry_rows
SELECT DISTINCT scenario, launch_id, phase, name, path FROM entry_rows
