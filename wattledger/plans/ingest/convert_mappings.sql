-- uses: readable_mappings
SELECT * EXCLUDE (file_path, record) FROM readable_mappings
