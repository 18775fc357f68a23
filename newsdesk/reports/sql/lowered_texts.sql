-- `texts` with `lowered`. DuckDB maps case letter by letter, so the two letters that Unicode treats
-- otherwise, dotted I and final sigma, are mapped first.
SELECT *, lower(replace(regexp_replace(text, '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'),
                        'İ', 'i' || chr(775))) AS lowered
FROM texts
