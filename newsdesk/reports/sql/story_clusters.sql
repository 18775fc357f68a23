WITH RECURSIVE mentions AS MATERIALIZED ({{mentions}}),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM mentions a JOIN mentions b USING (kind, lemma)
    WHERE b.date BETWEEN a.date - INTERVAL 6 HOURS AND a.date + INTERVAL 6 HOURS
    GROUP BY ALL
    HAVING count(*) >= 2
), reached AS (
    SELECT id, id AS origin FROM headlines
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT id, story_id, count(*) OVER story AS n_headlines,
       count(DISTINCT account) OVER story AS n_accounts
FROM (SELECT id, min(origin) AS story_id FROM reached GROUP BY id) JOIN headlines USING (id)
WINDOW story AS (PARTITION BY story_id)
