WITH mentioned AS MATERIALIZED ({{mentions}}),
texts AS (
    SELECT lemma AS text FROM mentioned UNION SELECT unnest([surface, lemma]) FROM gazetteer
), forms AS (
    SELECT text, array_to_string(words, ' ') AS form FROM ({{lowered_words}})
), listed AS (
    SELECT own.form, min(base.form) AS name_key
    FROM gazetteer JOIN forms own ON own.text = surface JOIN forms base ON base.text = lemma
    GROUP BY own.form
    HAVING min(base.form) = max(base.form) AND min(base.form) != ''
), keyed AS (
    SELECT id, kind, lemma, coalesce(name_key, form) AS name_key
    FROM mentioned JOIN forms ON text = lemma LEFT JOIN listed USING (form)
    WHERE form != ''
)
SELECT kind, lemma, n_headlines, name_key, first(kind) OVER variants AS main_kind,
       first(lemma) OVER variants AS main_lemma, n_name_headlines
FROM (SELECT kind, lemma, name_key, count(*) AS n_headlines FROM keyed GROUP BY ALL)
JOIN (SELECT name_key, count(DISTINCT id) AS n_name_headlines FROM keyed GROUP BY ALL) USING (name_key)
WINDOW variants AS (PARTITION BY name_key ORDER BY n_headlines DESC, kind, lemma)
