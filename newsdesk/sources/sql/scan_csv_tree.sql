-- Holds for files whose quoted fields have no line breaks.
WITH lines AS (
    SELECT path, unnest(regexp_extract_all(content, '[^\r\n]+')[2:]) AS line
    FROM outlet_files
    WHERE contains(split_part(path, '/', -1), '.csv')
), records AS (
    SELECT path,
           [nullif(if(f LIKE '''%', replace(f[2:-2], '''''', ''''), f), '')
            FOR f IN regexp_extract_all(line || ',', '(''(?:[^'']|'''')*''|[^,]*),', 1)] AS fields
    FROM lines
)
SELECT path, fields[1] AS outlet,
       try_cast(regexp_extract(fields[2], '^[+-]?\d+$') AS BIGINT) AS outlet_id,
       fields[3] AS account, fields[4] AS category, fields[5] AS importance, fields[6] AS country
FROM records
