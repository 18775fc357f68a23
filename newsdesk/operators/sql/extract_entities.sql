WITH texts AS (FROM headlines)
SELECT id, pos, n_tokens, label, lemma
FROM texts JOIN ({{names_in_texts}}) USING (headline)
