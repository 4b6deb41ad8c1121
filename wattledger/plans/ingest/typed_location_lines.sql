-- The raw location lines, split into fields and typed.
WITH split AS (
    SELECT state, landed_at, file_path,
           [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM location_lines
    WHERE line_no <> 1 AND trim(line, ' ') <> ''
)
SELECT CASE WHEN regexp_full_match(f[1], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN f[1]::DOUBLE END AS lon,
       CASE WHEN regexp_full_match(f[2], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN f[2]::DOUBLE END AS lat,
       f[3] AS number, f[4] AS street, f[5] AS unit, f[6] AS city, f[7] AS district, f[8] AS region,
       CASE WHEN regexp_full_match(f[9], '[+-]?\d+') THEN try_cast(f[9] AS INTEGER) END AS postcode,
       f[10] AS id, f[11] AS hash, f[12] AS tz, state, landed_at, file_path, f[13:] AS further
FROM split
