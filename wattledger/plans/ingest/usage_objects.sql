-- The raw usage lines that are one JSON object.
SELECT *, try_cast(line AS JSON) AS record
FROM usage_lines
WHERE json_type(try_cast(line AS JSON)) = 'OBJECT'
