WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM texts),
windows AS (
    SELECT row_no, doc_id, pos, string_agg(word, ' ') OVER ahead AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY row_no ORDER BY pos ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13),
removed AS (
    SELECT DISTINCT row_no, unnest(range(pos, pos + 13)) AS pos
    FROM (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase))),
kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY pos) AS text
    FROM words ANTI JOIN removed USING (row_no, pos)
    GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_no)
