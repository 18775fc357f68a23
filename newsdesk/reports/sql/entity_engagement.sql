SELECT kind, lemma, count(*) AS n_headlines, sum(likes)::BIGINT AS total_likes,
       avg(likes / usual) AS relative_likes
FROM ({{mentions}})
JOIN (SELECT account, avg(likes) AS usual FROM headlines GROUP BY account) USING (account)
WHERE likes IS NOT NULL AND usual > 0
GROUP BY ALL
HAVING count(*) >= 5
