-- uses: tariffs_by_file
SELECT * EXCLUDE (file_path) FROM tariffs_by_file
