-- uses: tariffs_by_file
SELECT 'usage' AS table_name, 'dt=' || dt AS partition_name, 'json' AS format,
       count(*) FILTER (trim(line, ' ') <> '') AS records
FROM usage_lines GROUP BY dt
UNION ALL
SELECT 'mappings', 'state=' || state, 'json', count(*) FILTER (trim(line, ' ') <> '')
FROM mapping_lines GROUP BY state
UNION ALL
SELECT 'locations', 'state=' || state, 'csv', count(*) FILTER (trim(line, ' ') <> '' AND line_no <> 1)
FROM location_lines GROUP BY state
UNION ALL
SELECT 'rates', '', 'xml', count(*) FROM tariffs_by_file
