-- uses: typed_location_lines
SELECT * EXCLUDE (landed_at, file_path, further) FROM typed_location_lines
