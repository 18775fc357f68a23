SELECT kind, lemma, count(*) AS n_headlines, count(DISTINCT account) AS n_accounts,
       lemma IN (SELECT unnest([surface, lemma]) FROM gazetteer) AS known_otherwise
FROM ({{mentions}})
JOIN (VALUES ('locations', 'GPE'), ('persons', 'PERSON'), ('organisations', 'ORG'),
             ('events', 'EVENT'), ('groups', 'NORP'), ('places', 'LOC'), ('objects', 'FAC'))
     kinds(kind, label) USING (kind)
ANTI JOIN gazetteer USING (lemma, label)
GROUP BY kind, lemma
HAVING n_accounts > 1
