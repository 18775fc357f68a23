-- `texts` with `words`, each in lower case. See lowered_texts for the two letters mapped first.
SELECT *, [lower(replace(regexp_replace(word, '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'), 'İ', 'i' || chr(775)))
           FOR word IN regexp_extract_all(text, '[\p{L}\p{N}]+')] AS words
FROM texts
