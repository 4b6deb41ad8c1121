-- uses: readable_usage
SELECT dt, line, count(*) AS copies
FROM usage_lines ANTI JOIN readable_usage USING (file_path, line_no)
WHERE trim(line, ' ') <> ''
GROUP BY dt, line
