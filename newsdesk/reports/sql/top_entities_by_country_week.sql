SELECT week, country, kind,
       row_number() OVER (PARTITION BY week, country, kind ORDER BY count(*) DESC, lemma)::INT
           AS rank_no,
       lemma, count(*) AS n_headlines, count(DISTINCT account) AS n_accounts
FROM (SELECT *, date_trunc('week', date)::DATE AS week FROM ({{mentions}}))
JOIN outlets USING (account)
GROUP BY week, country, kind, lemma
QUALIFY rank_no <= 10
