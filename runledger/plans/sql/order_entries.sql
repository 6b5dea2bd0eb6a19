-- uses: replace_manifest_table
SELECT * FROM replace_manifest_table
