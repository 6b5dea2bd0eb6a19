-- uses: new_entries
SELECT * FROM new_entries WHERE NOT ends_with(name, 'logs')
