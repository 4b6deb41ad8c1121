-- The tariffs of each XML file. DuckDB has no XML parser; a file counts as whole if it ends its root.
WITH elements AS (
    SELECT file_path,
           unnest(regexp_extract_all(regexp_replace(body, '(?s)<!--.*?-->', '', 'g'), '(?s)<row>.*?</row>')) AS element
    FROM rate_files
    WHERE regexp_matches(body, '</root>\s*$')
),
split AS (
    SELECT file_path,
           [nullif(regexp_extract(element, '(?s)<' || tag || '>\s*(.*?)\s*</' || tag || '>', 1), '')
            FOR tag IN ['from', 'to', 'type', 'rate', 'year', 'month', 'state']] AS f
    FROM elements
)
SELECT f[1] AS from_time, f[2] AS to_time, f[3] AS type,
       CASE WHEN regexp_full_match(f[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN f[4]::DOUBLE END AS rate,
       CASE WHEN regexp_full_match(f[5], '[+-]?\d+') THEN try_cast(f[5] AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(f[6], '[+-]?\d+') THEN try_cast(f[6] AS INTEGER) END AS month,
       f[7] AS state, file_path
FROM split
