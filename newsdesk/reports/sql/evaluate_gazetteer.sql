WITH texts AS (
    SELECT *, regexp_extract_all(headline, '(?s)[\s\v\p{Z}]*(?:[\p{L}\p{N}]+|.)') AS pieces
    FROM annotated_headlines
    WHERE spans IS NOT NULL
), found AS (
    SELECT example_id,
           length(regexp_replace(array_to_string(pieces[:pos + 1], ''), '[\p{L}\p{N}]+$|.$', ''))
               AS start_pos,
           length(array_to_string(pieces[:pos + n_tokens], '')) AS end_pos, label
    FROM texts JOIN ({{names_in_texts}}) USING (headline)
), marked AS (
    SELECT DISTINCT example_id, s.start_pos, s.end_pos, s.label
    FROM (SELECT example_id, unnest(spans) AS s FROM texts)
    WHERE s.start_pos IS NOT NULL AND s.end_pos IS NOT NULL
), counted AS (
    SELECT label,
           (SELECT count(*) FROM marked WHERE label = l.label) AS n_marked,
           (SELECT count(*) FROM found WHERE label = l.label) AS n_found,
           (SELECT count(*) FROM found NATURAL JOIN marked WHERE label = l.label) AS n_correct
    FROM unnest(['GPE', 'PERSON', 'ORG', 'EVENT', 'NORP', 'LOC', 'FAC']) l(label)
)
SELECT *, n_correct / nullif(n_found, 0) AS precision_score,
       n_correct / nullif(n_marked, 0) AS recall_score,
       2 * n_correct / nullif(n_found + n_marked, 0) AS f1_score
FROM counted
