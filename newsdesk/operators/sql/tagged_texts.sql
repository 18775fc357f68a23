-- The rows of `texts` with the seven entity lists of their headline.
WITH found AS (
    SELECT headline, list({label: label, lemma: lemma} ORDER BY pos) AS names
    FROM ({{names_in_texts}})
    GROUP BY headline
)
SELECT texts.*,
       [n.lemma FOR n IN coalesce(names, []) IF n.label = 'GPE'] AS locations,
       [n.lemma FOR n IN coalesce(names, []) IF n.label = 'PERSON'] AS persons,
       [n.lemma FOR n IN coalesce(names, []) IF n.label = 'ORG'] AS organisations,
       [n.lemma FOR n IN coalesce(names, []) IF n.label = 'EVENT'] AS events,
       [n.lemma FOR n IN coalesce(names, []) IF n.label = 'NORP'] AS groups,
       [n.lemma FOR n IN coalesce(names, []) IF n.label = 'LOC'] AS places,
       [n.lemma FOR n IN coalesce(names, []) IF n.label = 'FAC'] AS objects
FROM texts LEFT JOIN found USING (headline)
