WITH daily AS (
    SELECT date::DATE AS day, kind, lemma, count(*) AS n_headlines FROM ({{mentions}}) GROUP BY ALL
), compared AS (
    SELECT *, (SELECT coalesce(sum(n_headlines), 0)::BIGINT FROM daily e
               WHERE e.kind = d.kind AND e.lemma = d.lemma
                 AND e.day BETWEEN d.day - 7 AND d.day - 1) AS n_before
    FROM daily d
    WHERE n_headlines >= 2
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY score DESC, kind, lemma)::INT AS rank_no,
       kind, lemma, n_headlines, n_before, score
FROM (SELECT *, 7 * n_headlines / (n_before + 7) AS score FROM compared)
QUALIFY rank_no <= 10
