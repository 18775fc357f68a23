WITH profiles AS (
    SELECT account, kind, lemma,
           count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY account)) AS weight
    FROM ({{mentions}})
    GROUP BY account, kind, lemma
)
SELECT a.account AS account_a, b.account AS account_b, count(*) AS n_shared,
       sum(a.weight * b.weight) AS similarity
FROM profiles a JOIN profiles b USING (kind, lemma)
WHERE a.account < b.account
GROUP BY ALL
