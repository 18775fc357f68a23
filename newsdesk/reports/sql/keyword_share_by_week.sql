SELECT date_trunc('week', date)::DATE AS week, country, term, count(*) AS n_headlines,
       count(*) FILTER (regexp_matches(headline, term, 'i')) AS n_matching,
       n_matching / n_headlines AS share
FROM (SELECT *, unnest(['storm', 'vaccin', 'coalitie']) AS term FROM headlines)
JOIN outlets USING (account)
GROUP BY week, country, term
