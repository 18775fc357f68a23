WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
corpus AS (
    SELECT count(*) AS n_docs, sum(len(terms)) AS n_terms
    FROM texts WHERE NOT is_item AND len(terms) > 0),
counts AS MATERIALIZED (
    SELECT *, count(*) AS tf
    FROM (SELECT row_no, is_item, id, len(terms) AS n, unnest(terms) AS term FROM texts)
    GROUP BY ALL),
postings AS (
    SELECT row_no, id, term,
           floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT
           * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * n_docs // n_terms))) AS gain
    FROM counts, corpus WHERE NOT is_item),
scores AS (
    SELECT item.row_no, item.id AS item_id, doc.id AS doc_id, sum(item.tf * gain)::BIGINT AS score
    FROM counts item JOIN postings doc USING (term)
    WHERE is_item GROUP BY item.row_no, item.id, doc.row_no, doc.id)
SELECT item_id, (row_number() OVER (PARTITION BY row_no ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
