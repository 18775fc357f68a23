WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT row_no, string_agg(word, ' ') OVER ahead AS shingle
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM texts)
    WINDOW ahead AS (PARTITION BY row_no ORDER BY pos ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5 OR pos = 1),
sets AS (SELECT *, count(*) OVER (PARTITION BY row_no) AS size FROM shingles),
links AS (
    SELECT a.row_no, b.row_no AS other
    FROM sets a JOIN sets b ON a.shingle = b.shingle AND a.row_no <> b.row_no
    GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached AS (
    SELECT row_no, doc_id FROM texts
    UNION
    SELECT other, doc_id FROM reached JOIN links USING (row_no))
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE row_no = texts.row_no) AS n_shingles,
       (SELECT min(doc_id) FROM reached WHERE row_no = texts.row_no) AS component_id,
       row_no IN (SELECT row_no FROM links) AS has_link
FROM texts
