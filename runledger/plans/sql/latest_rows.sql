-- uses: entry_rows
SELECT * FROM entry_rows QUALIFY listed_at = max(listed_at) OVER (PARTITION BY root)
