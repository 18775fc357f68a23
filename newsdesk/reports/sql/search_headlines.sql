WITH texts AS (SELECT id, headline AS text FROM headlines),
worded AS MATERIALIZED (
    SELECT id, words, len(words) / avg(len(words)) OVER () AS length, count(*) OVER () AS n_all
    FROM ({{lowered_words}})
), counts AS (
    SELECT id, word, length, n_all, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
    FROM (SELECT id, length, n_all, unnest(words) AS word FROM worded)
    GROUP BY id, word, length, n_all
), searches AS (
    SELECT search_text, unnest(string_split(lower(search_text), ' ')) AS word
    FROM unnest(['storm dijk', 'Coalitie akkoord begroting', 'patiënt wachtlijst']) AS t(search_text)
)
SELECT search_text, id, account, date, headline,
       sum(ln(1 + (n_all - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length))) AS score
FROM searches JOIN counts USING (word) JOIN headlines USING (id)
GROUP BY ALL
