SELECT country, count(*) AS n_headlines
FROM headlines JOIN outlets USING (account)
GROUP BY country
