WITH mentions AS (SELECT *, count(*) OVER (PARTITION BY kind, lemma) AS n FROM ({{mentions}}))
SELECT a.kind AS kind_a, a.lemma AS lemma_a, b.kind AS kind_b, b.lemma AS lemma_b,
       count(*) AS n_together, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(*) FROM headlines) / (a.n * b.n) AS lift
FROM mentions a JOIN mentions b ON a.id = b.id AND (a.kind, a.lemma) < (b.kind, b.lemma)
GROUP BY kind_a, lemma_a, kind_b, lemma_b, n_a, n_b
HAVING count(*) > 1
