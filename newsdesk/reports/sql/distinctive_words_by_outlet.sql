WITH texts AS (SELECT id, headline AS text FROM headlines),
shares AS (SELECT account, count(*) / sum(count(*)) OVER () AS share FROM headlines GROUP BY account),
counts AS (
    SELECT account, word, count(DISTINCT id) AS a, (sum(a) OVER (PARTITION BY word))::BIGINT AS n
    FROM (SELECT id, unnest(words) AS word FROM ({{lowered_words}})) JOIN headlines USING (id)
    GROUP BY account, word
)
SELECT account, word, a AS n_headlines, n - a AS n_elsewhere, n * share AS expected,
       2 * (a * ln(a / expected) + if(a = n, 0, (n - a) * ln((n - a) / (n - expected)))) AS score
FROM counts JOIN shares USING (account)
WHERE a >= 3 AND a > expected AND score >= 10.83
