-- The raw mapping lines that are one JSON object.
SELECT *, try_cast(line AS JSON) AS record
FROM mapping_lines
WHERE json_type(try_cast(line AS JSON)) = 'OBJECT'
