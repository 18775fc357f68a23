SELECT account, count(*) AS n_headlines, min(date) AS first_date, max(date) AS last_date,
       (SELECT min(o.account) FROM outlets o WHERE lower(o.account) = lower(h.account)) AS listed_as
FROM headlines h ANTI JOIN outlets USING (account)
GROUP BY account
